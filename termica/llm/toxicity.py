"""A small convolutional text classifier for toxicity, trained in numpy.

Words are embedded by hash. Filters over one, two and three words slide over the
whole text, each keeps its highest value (max pooling), and a linear layer turns
those into a log-odds. Thresholds are calibrated by language, which is guessed
from the text's own function words; a score of 0.5 is the threshold.

Every labelled text is used, where it lies. Four fifths teach the network: each task
improves its own copy on its share of them, and the copies are averaged after each
round. The other fifth sets the thresholds, on texts that the network hasn't seen.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termica.llm.words import NOT_A_LETTER, U64, WordHasher
from termica.operators.sizing import join_few
from termica.session import run_dir

#: Texts that a task learns from before copies are averaged, at least, about; with too few, an average moves little.
TEXTS_PER_TASK = 4096
TEXTS_PER_STEP, ROUNDS = 64, 4
#: Thresholds are set to one part in so many of the log-odds, which are cut off beyond ``MOST_ODDS``.
ODDS_PARTS, MOST_ODDS = 64, 100
#: Clean and toxic texts that a language has at least, to get a threshold of its own.
TEXTS_PER_THRESHOLD = 10
HASH_BITS = 20
WIDTHS, FILTERS, DIMENSIONS = (1, 2, 3), 8, 8
#: Common function words of each language.
FUNCTION_WORDS = {
    "en": "the of and to in is that for it with as on be at by this",
    "de": "der die und das zu den von ist mit für auf nicht ein des im",
    "fr": "le la les et en un une est que dans pour qui sur du au",
    "es": "el los y que una es por con para del se las su como al",
}
NUMBERED = "words array<int>, label int, teaches boolean"


class Texts(NamedTuple):
    """Row numbers of the embedding table, with two zeros after each text, and where texts begin and end."""

    rows: np.ndarray
    ends: np.ndarray


class Network(NamedTuple):
    slots: np.ndarray  # hash to row of the embedding table; 0 for words not seen often enough
    embedding: np.ndarray
    filters: np.ndarray  # by place in the window
    bias: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray  # by language, the last for texts of none

    @staticmethod
    def windows() -> np.ndarray:
        return np.repeat(WIDTHS, FILTERS)


def _padded(rows: np.ndarray, ends: np.ndarray) -> Texts:
    lengths = np.diff(ends)
    out_ends = np.cumsum(np.append(0, lengths + 2))
    out = np.zeros(out_ends[-1], np.int32)
    out[np.arange(len(rows)) + np.repeat(2 * np.arange(len(lengths)), lengths)] = rows
    return Texts(out, out_ends)


def _products(vectors: np.ndarray, filters: np.ndarray, bias: np.ndarray) -> list[np.ndarray]:
    """Word vectors times each place of the filters that reach it: all of them, then the wider ones, then the widest."""
    parts = [vectors @ np.ascontiguousarray(f[:, place * FILTERS :]) for place, f in enumerate(filters)]
    parts[0] += bias
    return parts


def _responses(parts: list[np.ndarray], texts: Texts) -> np.ndarray:
    """Each filter's value at each word, from the products of the word vectors."""
    out = parts[0].take(texts.rows, axis=0)
    for place, part in enumerate(parts[1:], 1):
        out[:-place, place * FILTERS :] += part.take(texts.rows[place:], axis=0)
    return out


def first_network(words: np.ndarray, seen: np.ndarray, bad: np.ndarray, share: float, seed: int = 11) -> Network:
    """A network that hasn't learned yet, for ``words`` that ``seen`` texts hold, ``bad`` of them toxic.

    ``share`` is that of toxic texts among all. Thresholds are still 0.
    """
    rng = np.random.default_rng(seed)
    slots = np.zeros(1 << HASH_BITS, np.int32)
    slots[words] = np.arange(1, len(words) + 1)
    # The first dimension starts as how much more often toxic texts hold the word.
    odds = np.log((bad + share) / (seen - bad + 1 - share)) - np.log(share / (1 - share))
    embedding = rng.normal(0, 0.1, (len(words) + 1, DIMENSIONS)).astype(np.float32)
    embedding[1:, 0] = odds * np.minimum(1, seen / 10)
    embedding[0] = 0
    n_filters = FILTERS * len(WIDTHS)
    filters = rng.normal(0, 0.2, (max(WIDTHS), DIMENSIONS, n_filters)).astype(np.float32)
    filters[0, 0] = np.abs(filters[0, 0]) + 0.5
    for place in range(1, max(WIDTHS)):
        filters[place][:, Network.windows() <= place] = 0
    weights = np.append(np.full(n_filters, 0.1), -1).astype(np.float32)
    return Network(slots, embedding, filters, np.zeros(n_filters, np.float32), weights, np.zeros(len(FUNCTION_WORDS) + 1))


class Learner:
    """A copy of a network that learns from some texts at a time, by Adam.

    A step changes only the embeddings of words in its texts, so it costs the same however many words there are.
    """

    def __init__(self, network: Network, share: float) -> None:
        self.network = network._replace(**{c: getattr(network, c).copy() for c in ("embedding", "filters", "bias", "weights")})
        self.class_weights = 0.5 / max(1 - share, 1e-3), 0.5 / max(share, 1e-3)
        self.moments = [(np.zeros_like(p), np.zeros_like(p)) for p in self.network[1:5]]
        self.met, self.steps = np.zeros(len(network.embedding), bool), 0

    def step(self, numbers: np.ndarray, ends: np.ndarray, toxic: np.ndarray) -> None:
        slots, embedding, filters, bias, weights, _ = self.network
        texts = _padded(slots[numbers], ends)
        # The first of these is 0, which stands after each text.
        used, rows = np.unique(texts.rows, return_inverse=True)
        vectors = embedding[used]
        values = _responses(_products(vectors, filters, bias), Texts(rows, texts.ends))
        best = np.stack([a + values[a:b].argmax(axis=0) for a, b in zip(texts.ends, texts.ends[1:])])
        top = np.maximum(np.take_along_axis(values, best, axis=0), 0)
        p = 1 / (1 + np.exp(-np.clip(top @ weights[:-1] + weights[-1], -30, 30)))
        error = ((p - toxic) * np.where(toxic == 1, *self.class_weights[::-1]) / len(toxic)).astype(np.float32)
        back = error[:, None] * weights[:-1] * (top > 0)
        of_vectors, of_filters = np.zeros_like(vectors), np.zeros_like(filters)
        for place in range(max(WIDTHS)):
            at = rows[np.minimum(best + place, len(rows) - 1)]
            share = back * (Network.windows() > place)
            of_filters[place] = np.einsum("tfd,tf->df", vectors[at], share)
            np.add.at(of_vectors, at, share[:, :, None] * filters[place].T)
        of_vectors[0] = 0
        self.met[used] = True
        self.steps += 1
        grads = [of_vectors, of_filters, back.sum(axis=0), np.append(error @ top, error.sum())]
        for param, grad, (m, v), i in zip(self.network[1:5], grads, self.moments, (used, ..., ..., ...)):
            m[i] += 0.1 * (grad - m[i])
            v[i] += 0.01 * (grad * grad - v[i])
            param[i] -= 0.01 * (m[i] / (1 - 0.9**self.steps)) / (np.sqrt(v[i] / (1 - 0.99**self.steps)) + 1e-6)


def as_rows(network: Network) -> np.ndarray:
    """All that the network learns, in rows as long as an embedding, which come first."""
    rest = np.concatenate([network.filters.ravel(), network.bias, network.weights])
    rest = np.append(rest, np.zeros(-len(rest) % DIMENSIONS, np.float32))
    return np.concatenate([network.embedding, rest.reshape(-1, DIMENSIONS)])


def from_rows(network: Network, rows: np.ndarray) -> Network:
    """``network`` with what it learned replaced by ``rows``."""
    words, rest = len(network.embedding), rows[len(network.embedding) :].ravel()
    filters, bias, weights = np.split(rest, np.cumsum([network.filters.size, network.bias.size]))
    return network._replace(
        embedding=rows[:words],
        filters=filters.reshape(network.filters.shape),
        bias=bias,
        weights=weights[: network.weights.size],
    )


def log_odds(network: Network, products: list[np.ndarray], numbers: np.ndarray, ends: np.ndarray) -> np.ndarray:
    texts = _padded(network.slots[numbers], ends)
    top = np.maximum(np.maximum.reduceat(_responses(products, texts), texts.ends[:-1], axis=0), 0)
    return top @ network.weights[:-1] + network.weights[-1]


def _function_words() -> np.ndarray:
    """The language each word number is a function word of, plus one; 0 for most."""
    out = np.zeros(1 << HASH_BITS, np.int8)
    for i, words in enumerate(FUNCTION_WORDS.values(), 1):
        for found in WordHasher(NOT_A_LETTER)(pa.array([words])):
            out[numbers(found.hashes)] = i
    return out


def numbers(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> U64(64 - HASH_BITS)).astype(np.int64)


def languages(numbers: np.ndarray, ends: np.ndarray, function_words: np.ndarray) -> np.ndarray:
    """The language with most function words in each text; one past the last where there are none."""
    kinds = len(FUNCTION_WORDS) + 1
    owner = np.repeat(np.arange(len(ends) - 1), np.diff(ends))
    counts = np.bincount(owner * kinds + function_words[numbers], minlength=(len(ends) - 1) * kinds).reshape(-1, kinds)
    return np.where(counts[:, 1:].any(axis=1), counts[:, 1:].argmax(axis=1), kinds - 1)


def best_threshold(odds: np.ndarray, clean: np.ndarray, toxic: np.ndarray) -> float:
    """The log-odds that separates the labels with fewest errors, halfway between neighbours.

    ``odds`` are distinct and rise; ``clean`` and ``toxic`` texts have each.
    """
    errors = np.append(0, np.cumsum(toxic)) + np.append(np.cumsum(clean[::-1])[::-1], 0)
    cut = np.flatnonzero(errors == errors.min())
    edges = np.concatenate([[odds[0] - 1], (odds[1:] + odds[:-1]) / 2, [odds[-1] + 1]])
    return float(edges[cut[len(cut) // 2]])


def _texts(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word numbers of a batch's texts, where each text ends, and the labels."""
    words = batch.column("words")
    ends = np.append(0, np.cumsum(words.value_lengths().to_numpy(zero_copy_only=False)))
    return words.flatten().to_numpy(), ends, batch.column("label").to_numpy()


def _numbered(docs: DataFrame, text: str) -> DataFrame:
    """The word numbers of each text, with its ``label`` and whether it ``teaches``."""

    def as_numbers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(NOT_A_LETTER)
        for batch in batches:
            for words in hasher(batch.column(text)):
                found = pa.array(numbers(words.hashes).astype(np.int32))
                rows = pa.ListArray.from_arrays(words.ends.astype(np.int32), found)
                rest = [batch.column(c).slice(words.first, len(rows)) for c in ("label", "teaches")]
                yield pa.RecordBatch.from_arrays([rows, *rest], ["words", "label", "teaches"])

    return docs.select(text, "label", "teaches").mapInArrow(as_numbers, NUMBERED)


def _count_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many texts of a task hold each word, and how many of those are toxic."""
    seen, bad = np.zeros(1 << HASH_BITS, np.int64), np.zeros(1 << HASH_BITS, np.int64)
    for batch in batches:
        flat, ends, toxic = _texts(batch)
        for a, b, is_toxic in zip(ends, ends[1:], toxic):
            held = np.unique(flat[a:b])
            seen[held] += 1
            bad[held] += is_toxic
    words = np.flatnonzero(seen)
    yield pa.RecordBatch.from_arrays([pa.array(x) for x in (words, seen[words], bad[words])], ["word", "seen", "bad"])


def _learn_round(texts: DataFrame, network: Network, share: float, seed: int) -> Network:
    """The network after each task has gone through its texts once: the average of the tasks' copies.

    A word's embedding is averaged over the tasks that met the word.
    """
    shared, columns = texts.sparkSession.sparkContext.broadcast(network), [f"x{i}" for i in range(DIMENSIONS)]

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        learner, rng = Learner(shared.value, share), np.random.default_rng(seed)
        for batch in batches:
            flat, ends, toxic = _texts(batch)
            order = rng.permutation(len(toxic))
            for at in range(0, len(order), TEXTS_PER_STEP):
                some = order[at : at + TEXTS_PER_STEP]
                parts = [flat[ends[i] : ends[i + 1]] for i in some]
                learner.step(np.concatenate(parts), np.cumsum([0, *map(len, parts)]), toxic[some])
        if learner.steps:
            rows = as_rows(learner.network)
            changed = np.append(np.flatnonzero(learner.met), np.arange(len(learner.met), len(rows)))
            yield pa.RecordBatch.from_arrays([pa.array(changed), *map(pa.array, rows[changed].T.copy())], ["row", *columns])

    copies = texts.mapInArrow(learn, ", ".join(["row long", *(f"{c} float" for c in columns)]))
    learned = copies.groupBy("row").agg(*[F.avg(c).cast("float").alias(c) for c in columns]).toArrow()
    rows = as_rows(network)
    rows[learned.column("row").to_numpy()] = np.stack([learned.column(c).to_numpy() for c in columns], axis=1)
    shared.destroy()
    return from_rows(network, rows)


def _set_thresholds(texts: DataFrame, network: Network) -> None:
    """Thresholds from all ``texts``; languages with few examples get the threshold of all.

    Without any texts nothing reaches the threshold.
    """
    shared = texts.sparkSession.sparkContext.broadcast(network)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network, spoken = shared.value, _function_words()
        products = _products(network.embedding, network.filters, network.bias)
        for batch in batches:
            flat, ends, _ = _texts(batch)
            odds = np.clip(log_odds(network, products, flat, ends), -MOST_ODDS, MOST_ODDS)
            odds = np.floor(odds * ODDS_PARTS).astype(np.int32)
            found = [pa.array(languages(flat, ends, spoken)), pa.array(odds), batch.column("label")]
            yield pa.RecordBatch.from_arrays(found, ["language", "odds", "label"])

    placed = texts.mapInArrow(place, "language long, odds int, label int").groupBy("language", "odds")
    counts = placed.agg(F.sum(1 - F.col("label")).alias("clean"), F.sum("label").alias("toxic")).toPandas()

    def best(some) -> float:
        by_odds = some.groupby("odds")[["clean", "toxic"]].sum().sort_index()
        return best_threshold((by_odds.index.to_numpy() + 0.5) / ODDS_PARTS, *by_odds.to_numpy().T)

    network.thresholds[:] = best(counts) if len(counts) else 1e3
    for i in range(len(FUNCTION_WORDS)):
        some = counts[counts.language == i]
        if min(some.clean.sum(), some.toxic.sum()) >= TEXTS_PER_THRESHOLD:
            network.thresholds[i] = best(some)


def train(
    docs: DataFrame, labels: DataFrame, *, key: str = "doc_id", text: str = "text", label: str = "toxic"
) -> Network:
    """Learn from all ``docs`` that are labelled 0 or 1. Without any, every score is below 0.5.

    A hash of the key says which texts teach and which set thresholds.
    """
    spark = docs.sparkSession
    known = labels.where(F.col(label).isin(0, 1)).select(key, F.col(label).cast("int").alias("label"))
    labelled = join_few(docs.select(key, F.col(text).alias("_text")), known, key)
    labelled = labelled.withColumn("teaches", F.pmod(F.xxhash64(F.lit(7), key), F.lit(5)) != 0)
    # Read in each round, so the texts are stored as numbers.
    folder = run_dir(spark, "toxicity")
    _numbered(labelled, "_text").write.parquet(folder)
    stored = spark.read.schema(NUMBERED).parquet(folder)
    settling, texts = stored.where("not teaches"), stored.where("teaches")
    n, toxic = texts.agg(F.count("label"), F.coalesce(F.sum("label"), F.lit(0))).first()
    # A copy for each core at most: each is sent through a shuffle, in every round.
    texts = texts.coalesce(max(1, min(n // TEXTS_PER_TASK, spark.sparkContext.defaultParallelism)))
    share = (toxic + 1) / (n + 2)
    counts = texts.mapInArrow(_count_texts, "word long, seen long, bad long").groupBy("word")
    counts = counts.agg(F.sum("seen").alias("seen"), F.sum("bad").alias("bad")).where("seen >= 3").toArrow().sort_by("word")
    network = first_network(*(counts.column(c).to_numpy() for c in ("word", "seen", "bad")), share)
    for i in range(ROUNDS if len(counts) else 0):
        network = _learn_round(texts, network, share, i)
    _set_thresholds(settling, network)
    return network


def score_toxicity(docs: DataFrame, network: Network, *, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``score``, from 0 to 1, of each whole text; 0.5 or more is toxic.

    Nothing but the text is used. A null text scores like an empty one. Columns pass
    through, or only those in ``keep``; one named ``score`` is replaced.
    """
    kept = [c for c in docs.columns if c != "score" and (keep is None or c in keep)]
    shared = docs.sparkSession.sparkContext.broadcast(network)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network, hasher, spoken = shared.value, WordHasher(NOT_A_LETTER), _function_words()
        products = _products(network.embedding, network.filters, network.bias)
        for batch in batches:
            for words in hasher(batch.column(text)):
                found = numbers(words.hashes)
                odds = log_odds(network, products, found, words.ends)
                odds = odds - network.thresholds[languages(found, words.ends, spoken)]
                rows = batch.slice(words.first, len(odds))
                scores = pa.array(1 / (1 + np.exp(-np.clip(odds.astype(np.float64), -500, 500))))
                yield pa.RecordBatch.from_arrays([*map(rows.column, kept), scores], [*kept, "score"])

    return docs.mapInArrow(score, docs.select(*kept).schema.add("score", "double"))


def is_toxic(score: str | Column) -> Column:
    return (F.col(score) if isinstance(score, str) else score) >= 0.5
