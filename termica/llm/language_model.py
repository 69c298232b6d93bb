"""An interpolated modified Kneser-Ney bigram model, counted in Spark and memory-mapped by workers.

Counting keeps every bigram. Tasks count the bigrams of their texts and send
them, as sorted arrays, to buckets by context word; the contexts of very common
words are spread over several buckets. A bucket adds up its counts, writes them
as a sorted array of hashes to a folder that all workers share, and passes on
what it knows of each word: how often and before how many words it stands, and
after how many. Those are added up by word and written in the same way.

Scoring maps the arrays into memory and looks up each batch's distinct words and
bigrams in sorted order, so a worker reads only the pages it needs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termica.llm.arrays import map_array, write_array
from termica.llm.words import U64, WordHasher, commonness_of, mix, word_commonness

#: What stands before the first word and after the last.
BEGIN, END = U64(1), U64(2)
#: Tokens counted or scored together, and tokens to a bucket.
BATCH_TOKENS, BUCKET_TOKENS = 2_000_000, 2_000_000
#: Word statistics lie in this many files, by the top bits of the hash.
WORD_FILES_BITS = 5
WORD_FIELDS = ("count", "once", "twice", "followers", "preceded")


class Model(NamedTuple):
    folder: str
    buckets: int
    #: Training tokens, distinct ones, distinct bigrams.
    tokens: int
    vocabulary: int
    bigrams: int
    #: Discounts for counts of one, two, and three or more: of bigrams and of single words.
    bigram_discounts: tuple[float, ...]
    word_discounts: tuple[float, ...]
    #: What the discounts of single words leave to each known word and to one unknown.
    unseen: float


def _token_batches(texts: pa.Array, hasher: WordHasher) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """First row, each token with the one before it, and where each text's tokens begin and end."""
    held: list[tuple[int, np.ndarray, np.ndarray]] = []

    def tokens() -> tuple[int, np.ndarray, np.ndarray, np.ndarray]:
        lengths = np.concatenate([np.diff(ends) for _, _, ends in held]) + 1
        ends = np.cumsum(np.append(0, lengths))
        token = np.full(ends[-1], END, U64)
        inside = np.ones(ends[-1], bool)
        inside[ends[1:] - 1] = False
        token[inside] = np.concatenate([hashes for _, hashes, _ in held])
        before = np.append(BEGIN, token[:-1])
        before[ends[:-1]] = BEGIN
        return held[0][0], before, token, ends

    for words in hasher(texts):
        held.append(words)
        if sum(len(w.hashes) for w in held) >= BATCH_TOKENS:
            yield tokens()
            held = []
    if held:
        yield tokens()


def _pair(before: np.ndarray, token: np.ndarray) -> np.ndarray:
    return mix(before * U64(0x9E3779B97F4A7C15) + token)


def _bucket(before: np.ndarray, token: np.ndarray, common: np.ndarray, buckets: int) -> np.ndarray:
    """By context, but a context with a bucket's share of tokens or more takes up several buckets."""
    spread = np.ceil(2.0 ** (np.arange(256) / 8) / BUCKET_TOKENS).astype(U64)
    turn = (token >> U64(7)) % spread[commonness_of(before, common)]
    return ((mix(before + turn) >> U64(8)) % U64(buckets)).astype(np.int32)


def _bytes(arrays: list[np.ndarray]) -> pa.Array:
    return pa.array([a.tobytes() for a in arrays], pa.binary())


def _joined(table: pa.Table, name: str, dtype: type) -> np.ndarray:
    parts = [np.frombuffer(x.as_buffer(), dtype) for x in table.column(name)]
    return np.concatenate([*parts, np.zeros(0, dtype)])


def _sum_by(keys: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct ``keys`` in order, and the sums of the ``values`` of each."""
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)
    return keys[first], *(np.add.reduceat(v[order], first) if len(keys) else v for v in values)


def _counts_of_counts(counts: np.ndarray) -> list[int]:
    return [int((counts == i).sum()) for i in range(1, 5)]


def discounts(counts: list[int]) -> tuple[float, ...]:
    """The modified Kneser-Ney discounts from how many items occur one to four times.

    Half of each count where a small corpus lacks one of those, so that unseen
    items always keep some probability.
    """
    n1, n2, n3, n4 = counts
    if not all(counts):
        return 0.5, 1.0, 1.5
    y = n1 / (n1 + 2 * n2)
    exact = 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3
    return tuple(min(max(d, 0.05), 0.95 * i) for i, d in enumerate(exact, 1))


def train(docs: DataFrame, folder: str, *, text: str = "text") -> Model:
    """Count the bigrams of all ``docs`` and write the model's arrays to ``folder``, which workers share."""
    spark = docs.sparkSession
    commonness = word_commonness(docs, text)
    buckets = max(1, math.ceil((2.0 ** (commonness[commonness > 0] / 8)).sum() / BUCKET_TOKENS))
    common = spark.sparkContext.broadcast(commonness)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            for _, before, token, _ in _token_batches(batch.column(0), hasher):
                pairs, at, n = np.unique(_pair(before, token), return_index=True, return_counts=True)
                order = np.argsort(before[at])
                before, token, n = before[at][order], token[at][order], n[order].astype(np.uint32)
                bucket = _bucket(before, token, common.value, buckets)
                order = np.argsort(bucket, kind="stable")
                found, first = np.unique(bucket[order], return_index=True)
                parts = np.split(order, first[1:])
                contexts = [np.unique(before[p], return_counts=True) for p in parts]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(found, pa.int32()),
                        _bytes([c for c, _ in contexts]),
                        _bytes([runs.astype(np.uint32) for _, runs in contexts]),
                        _bytes([token[p] for p in parts]),
                        _bytes([n[p] for p in parts]),
                    ],
                    ["bucket", "before", "runs", "token", "n"],
                )

    def add_bucket(key: tuple, table: pa.Table) -> pa.Table:
        before = np.repeat(_joined(table, "before", U64), _joined(table, "runs", np.uint32))
        token, n = _joined(table, "token", U64), _joined(table, "n", np.uint32).astype(np.int64)
        pairs = _pair(before, token)
        distinct, at = np.unique(pairs, return_index=True)
        _, n = _sum_by(pairs, n)
        write_array(folder, f"pairs-{key[0].as_py()}", distinct)
        write_array(folder, f"counts-{key[0].as_py()}", np.minimum(n, 255).astype(np.uint8))
        write_array(folder, f"large-{key[0].as_py()}", n[n >= 255])
        before, token = before[at], token[at]
        one = np.ones(len(n), np.int64)
        words, *fields = _sum_by(
            np.concatenate([before, token]),
            *(np.concatenate([x, 0 * one]) for x in (n, n == 1, n == 2, one)),
            np.concatenate([0 * one, one]),
        )
        files, first = np.unique(words >> U64(64 - WORD_FILES_BITS), return_index=True)
        stats = _counts_of_counts(n)
        return pa.table(
            {
                "file": pa.array(files.astype(np.int32)),
                "word": _bytes(np.split(words, first[1:])),
                **{
                    name: _bytes(np.split(field.astype(np.uint32), first[1:]))
                    for name, field in zip(WORD_FIELDS, fields)
                },
                "pairs_seen": pa.array([stats, *[[0] * 4] * (len(files) - 1)], pa.list_(pa.int64())),
            }
        )

    def add_words(key: tuple, table: pa.Table) -> pa.Table:
        words, *fields = _sum_by(
            _joined(table, "word", U64), *(_joined(table, f, np.uint32).astype(np.int64) for f in WORD_FIELDS)
        )
        write_array(folder, f"words-{key[0].as_py()}", words)
        write_array(folder, f"fields-{key[0].as_py()}", np.stack(fields, axis=1))
        count, preceded = fields[0], fields[-1]
        seen = np.sum(table.column("pairs_seen").to_pylist(), axis=0).tolist()
        totals = [int(count.sum()), int((preceded > 0).sum()), int(preceded.sum())]
        return pa.table({"totals": pa.array([[*totals, *_counts_of_counts(preceded), *seen]], pa.list_(pa.int64()))})

    counted = docs.select(text).mapInArrow(count, "bucket int, before binary, runs binary, token binary, n binary")
    fields = ", ".join(f"{f} binary" for f in WORD_FIELDS)
    rows = (
        counted.groupBy("bucket")
        .applyInArrow(add_bucket, f"file int, word binary, {fields}, pairs_seen array<bigint>")
        .groupBy("file")
        .applyInArrow(add_words, "totals array<bigint>")
        .collect()
    )
    write_array(folder, "common", commonness)
    totals = np.sum([r.totals for r in rows], axis=0).tolist() if rows else [0] * 11
    tokens, vocabulary, bigrams, once, twice = totals[:5]
    off = discounts(totals[3:7])
    left = np.dot(off, [once, twice, vocabulary - once - twice]) / bigrams if bigrams else 1.0
    return Model(folder, buckets, tokens, vocabulary, bigrams, discounts(totals[7:]), off, left / (vocabulary + 1))


class Scorer:
    """Looks up words and bigrams in a model's arrays."""

    def __init__(self, model: Model) -> None:
        self.model = model
        self.array = lru_cache(maxsize=500)(lambda name, dtype: map_array(model.folder, name, dtype))
        self.common = self.array("common", np.uint8)
        self.texts = self.words(np.array([BEGIN]))[0, 0]

    def _found(self, name: str, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of the sorted ``keys`` in an array, and which of them it has."""
        array = self.array(name, U64)
        at = np.searchsorted(array, keys)
        at[at == len(array)] = 0
        return at, array[at] == keys

    def words(self, words: np.ndarray) -> np.ndarray:
        """The fields of sorted ``words``; zeros for unknown ones."""
        out = np.zeros((len(words), len(WORD_FIELDS)), np.int64)
        files, first = np.unique(words >> U64(64 - WORD_FILES_BITS), return_index=True)
        for file, rows in zip(files, np.split(np.arange(len(words)), first[1:])):
            if len(self.array(f"words-{file}", U64)):
                at, known = self._found(f"words-{file}", words[rows])
                fields = self.array(f"fields-{file}", np.int64).reshape(-1, len(WORD_FIELDS))
                out[rows[known]] = fields[at[known]]
        return out

    def pairs(self, before: np.ndarray, token: np.ndarray, pairs: np.ndarray) -> np.ndarray:
        """How often sorted ``pairs`` were seen."""
        out = np.zeros(len(pairs), np.int64)
        bucket = _bucket(before, token, self.common, self.model.buckets)
        order = np.argsort(bucket, kind="stable")
        buckets, first = np.unique(bucket[order], return_index=True)
        for b, rows in zip(buckets, np.split(order, first[1:])):
            if len(self.array(f"pairs-{b}", U64)):
                at, known = self._found(f"pairs-{b}", pairs[rows])
                counts = self.array(f"counts-{b}", np.uint8)
                n = counts[at].astype(np.int64)
                many = known & (n == 255)
                if many.any():
                    rank = np.searchsorted(np.flatnonzero(counts == 255), at[many])
                    n[many] = self.array(f"large-{b}", np.int64)[rank]
                out[rows[known]] = n[known]
        return out

    def score(self, before: np.ndarray, token: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Of each token: whether it is known, and its log10 probability by add-one smoothing and by the model."""
        m = self.model
        words, place = np.unique(np.append(before, token), return_inverse=True)
        context, word = np.split(place, 2)
        count, once, twice, followers, preceded = self.words(words).T
        # Nothing follows the end, which occurs once in every text, as the beginning does.
        occurs = np.where(words == END, self.texts, count)
        base = np.log10((occurs + 1) / (m.tokens + m.vocabulary + 1))

        off = np.array([0, *m.word_discounts])[np.minimum(preceded, 3)]
        alone = (preceded - off) / max(m.bigrams, 1) + m.unseen
        left = np.dot(m.bigram_discounts, [once, twice, followers - once - twice]) / np.maximum(count, 1)

        pairs, at, place = np.unique(_pair(before, token), return_index=True, return_inverse=True)
        n = self.pairs(before[at], token[at], pairs)
        n, context, word_of = n - np.array([0, *m.bigram_discounts])[np.minimum(n, 3)], context[at], word[at]
        seen = count[context] > 0
        p = np.where(seen, n / np.maximum(count[context], 1) + left[context] * alone[word_of], alone[word_of])
        return (occurs > 0)[word], base[word], np.log10(p)[place]


def score_texts(docs: DataFrame, model: Model, *, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``n_tokens, n_known, base_score, score, perplexity`` of each whole text.

    Tokens are the words between ASCII white space, with A-Z in lower case, and one
    end. ``score`` is the text's log10 probability by the model, ``base_score`` by
    its word counts alone, plus one. A null text is empty: only its end is scored.
    Columns of ``docs`` pass through, or only those in ``keep``; those named like an
    output are replaced.
    """
    outputs = {"n_tokens": "long", "n_known": "long", "base_score": "double", "score": "double", "perplexity": "double"}
    kept = [c for c in docs.columns if c not in outputs and (keep is None or c in keep)]
    schema = docs.select(*kept).schema
    for name, kind in outputs.items():
        schema = schema.add(name, kind)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer, hasher = Scorer(model), WordHasher()
        for batch in batches:
            for first, before, token, ends in _token_batches(batch.column(text), hasher):
                known, base, log_p = (np.add.reduceat(x, ends[:-1], dtype=float) for x in scorer.score(before, token))
                n = np.diff(ends)
                columns = [n, known.astype(np.int64), base, log_p, 10 ** (-log_p / n)]
                rows = batch.slice(first, len(n))
                yield pa.RecordBatch.from_arrays(
                    [*map(rows.column, kept), *map(pa.array, columns)], names=[*kept, *outputs]
                )

    return docs.mapInArrow(score, schema)


def in_part(key: str, parts: int, part: int) -> Column:
    """Whether a row falls in the given one of ``parts`` by the CRC-32 of its key as text; false for a null key."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % parts == part, F.lit(False))
