"""Packing documents into training sequences as a cutting-stock problem.

Documents are cut into whole sequences and a rest. How many rests there are of
each length is all that a plan needs: a pattern is a set of lengths that fill a
sequence, and a linear program says how often to use which. It starts from
patterns of equal lengths and takes in one more pattern at a time, the one that is
worth most at the current prices of lengths; a knapsack problem finds it, solved
by dynamic programming.

The numbers of uses are rounded down, and the rests of each length are handed out
to the patterns in the order of their rank. Those left over are laid end to end
and cut where a sequence is full, so only the last sequence is padded.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from termica.llm.bpe import LATIN, LATIN_SPLIT, MOST_KEPT, ROWS_OUT, SPLIT, byte_letters
from termica.operators.sizing import broadcast_if_small
from termica.session import run_dir

#: The plan is good enough when it needs at most this much more than the tokens fill.
GAP = 0.001
#: Patterns taken in at most. A plan that is not good enough by then only leaves more documents to cut.
MOST_STEPS = 200


def best_pattern(prices: np.ndarray) -> tuple[float, np.ndarray]:
    """The most valuable set of lengths that fit in a sequence: its value, and how often it has each length.

    ``prices[i]`` is what length ``i + 1`` is worth; what costs something is left out.
    """
    room = len(prices)
    value, last = np.zeros(room + 1), np.zeros(room + 1, np.int64)
    backwards = value[::-1]
    for space in range(1, room + 1):
        gains = prices[:space] + backwards[room + 1 - space :]
        best = int(gains.argmax())
        if gains[best] > value[space - 1]:
            value[space], last[space] = gains[best], best + 1
        else:
            value[space] = value[space - 1]
    pattern, space = np.zeros(room), room
    while space:
        if last[space]:
            pattern[last[space] - 1] += 1
        space -= max(1, last[space])
    return float(value[room]), pattern


def first_patterns(lengths: np.ndarray, demand: np.ndarray, room: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Patterns that together meet the demand (a column for each length), their inverse, and how often to use each.

    Each is filled with the longest lengths left, and used until one of them runs out: that is the length it stands for.
    """
    left, patterns = demand.astype(float), np.zeros((len(lengths), len(lengths)))
    inverse, uses = np.zeros_like(patterns), np.zeros(len(lengths))
    for _ in lengths:
        open_ = np.flatnonzero(left)
        pattern, space, at = np.zeros(len(lengths)), room, len(open_) - 1
        while at >= 0:
            longest = open_[at]
            pattern[longest] = space // lengths[longest]
            space %= lengths[longest]
            at = min(at, int(np.searchsorted(lengths[open_], space, "right"))) - 1
        some = np.flatnonzero(pattern)
        until = left[some] / pattern[some]
        out = some[until.argmin()]
        left[some] -= until.min() * pattern[some]
        left[out] = 0
        patterns[:, out], uses[out] = pattern, until.min()
        # Later patterns don't hold this length, so its row of the inverse follows from earlier ones.
        inverse[out, out] = 1
        earlier = np.flatnonzero(patterns[out])
        earlier = earlier[earlier != out]
        inverse[out] -= (patterns[out, earlier, None] * inverse[earlier]).sum(axis=0)
        inverse[out] /= pattern[out]
    return patterns, inverse, uses


def cutting_plan(lengths: np.ndarray, demand: np.ndarray, room: int) -> tuple[np.ndarray, np.ndarray]:
    """Patterns (a column each) and how often to use them whole, so that they take no more than ``demand``."""
    # A little more demand, uneven so that steps don't go round in circles; it is less than one of any length.
    wanted = demand + np.random.default_rng(1).uniform(0.1, 0.5, len(demand))
    patterns, inverse, uses = first_patterns(lengths, wanted, room)
    enough = (1 + GAP) * (lengths * wanted).sum() / room
    for step in range(MOST_STEPS):
        if uses.sum() <= enough:
            break
        prices = np.full(room, -1.0)
        prices[lengths - 1] = inverse.sum(axis=0)
        value, pattern = best_pattern(prices)
        if value <= 1 + 1e-9:
            break
        pattern = pattern[lengths - 1]
        held = np.flatnonzero(pattern)
        change = (inverse[:, held] * pattern[held]).sum(axis=1)
        able = np.flatnonzero(change > 1e-9)
        ratio = uses[able] / change[able]
        out, most = able[ratio.argmin()], ratio.min()
        patterns[:, out] = pattern
        row = inverse[out] / change[out]
        inverse -= change[:, None] * row
        inverse[out] = row
        uses = np.maximum(uses - most * change, 0)
        uses[out] = most
    return patterns.astype(np.int64), np.floor(uses + 1e-9).astype(np.int64)


class Places(NamedTuple):
    """Where the rests of one length go, from rank ``first`` to before ``end``.

    ``each`` of them lie side by side in a sequence, from token ``position`` of all
    sequences on; the next ones lie in the next sequence.
    """

    length: int
    first: int
    end: int
    each: int
    position: int


def places(counts: dict[int, int], room: int) -> list[Places]:
    """Where pieces of each length go, given how many there are; only the last sequence isn't full."""
    lengths = np.array(sorted(counts), np.int64)
    if not len(lengths):
        return []
    demand = np.array([counts[n] for n in lengths.tolist()], np.int64)
    patterns, uses = cutting_plan(lengths, demand, room)
    out, rank, position = [], np.zeros(len(lengths), np.int64), 0
    for pattern, n in zip(patterns.T, uses.tolist()):
        if n and (pattern * lengths).sum() == room:
            at = position
            for i in np.flatnonzero(pattern):
                each = int(pattern[i])
                out.append(Places(int(lengths[i]), int(rank[i]), int(rank[i]) + n * each, each, at))
                rank[i] += n * each
                at += each * int(lengths[i])
            position += n * room
    # The others lie end to end.
    for length, first, end in zip(lengths.tolist(), rank.tolist(), demand.tolist()):
        if end > first:
            out.append(Places(length, first, end, end - first, position))
            position += (end - first) * length
    return out


class WordEncoder:
    """Token ids of whole texts, as the tokenizer gives them; each distinct word is encoded once."""

    def __init__(self, definition: str) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.marks = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.letters = {byte: letter for letter, byte in byte_letters().items()}
        self.words: dict[str, bytes] = {}

    def __call__(self, text: str) -> bytes:
        """The ids as 32-bit numbers."""
        if any(mark in text for mark in self.marks):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.int32).tobytes()
        words = (LATIN_SPLIT if text.isascii() or LATIN.fullmatch(text) else SPLIT).findall(text)
        known = self.words
        if len(known) > MOST_KEPT:
            known.clear()
        for word in set(words).difference(known):
            tokens = self.tokenizer.model.tokenize(word.encode().decode("latin-1").translate(self.letters))
            known[word] = np.array([t.id for t in tokens], np.int32).tobytes()
        return b"".join(map(known.__getitem__, words))


def token_pieces(docs: DataFrame, tokenizer: str, *, key: str, text: str, room: int, end: int) -> DataFrame:
    """``key, start, length, token_ids, doc_tokens, nth``: each text's ids and ``end``, cut into pieces of ``room``.

    ``nth`` numbers the pieces of one length within a task.
    """
    with open(tokenizer, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())
    last = np.array([end], np.int32).tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, seen = WordEncoder(definition.value), np.zeros(room + 1, np.int64)
        for whole in batches:
            for at in range(0, whole.num_rows, ROWS_OUT):
                batch = whole.slice(at, ROWS_OUT)
                ids = [encoder(t or "") + last for t in batch.column(1).to_pylist()]
                sizes = np.array([len(x) // 4 for x in ids], np.int64)
                pieces = -(-sizes // room)
                row = np.repeat(np.arange(len(ids)), pieces)
                start = (np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * room
                length = np.minimum(sizes[row] - start, room)
                order = np.argsort(length, kind="stable")
                n = np.bincount(length, minlength=room + 1)
                nth = np.empty(len(row), np.int64)
                nth[order] = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n) + np.repeat(seen, n)
                seen += n
                ends = np.append(0, np.cumsum(length)).astype(np.int32)
                tokens = pa.ListArray.from_arrays(ends, np.frombuffer(b"".join(ids), np.int32))
                columns = [start, length, tokens, sizes[row], nth]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(row)), *map(pa.array, columns)],
                    ["key", "start", "length", "token_ids", "doc_tokens", "nth"],
                )

    id_type = docs.schema[key].dataType.simpleString()
    numbers = "start bigint, length bigint, token_ids array<int>, doc_tokens bigint, nth bigint"
    return docs.select(F.col(key).alias("key"), text).mapInArrow(encode, f"key {id_type}, {numbers}")


def pack_documents(
    docs: DataFrame, tokenizer: str, *, key: str = "doc_id", text: str = "text", room: int = 1024, end: int = 0
) -> DataFrame:
    """``key, start, length, token_ids, doc_tokens, sequence_id, offset``: a row for each piece of a document.

    A document is its text's ids followed by ``end``; null text is empty, so each row
    of ``docs`` gives ``doc_tokens`` of one or more. Documents longer than ``room``
    are cut every ``room`` tokens, and a few of the rests once more. ``start`` counts
    the document's tokens before the piece, ``offset`` those before it in its
    sequence. All sequences but the last are full. Repeated and null keys are kept
    apart as rows. Columns other than the two named are ignored.

    Pieces are written to the shared folder once. The plan needs only the number of
    pieces of each length, and reading them back, each finds its place by its rank.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "packing")
    pieces = token_pieces(docs, tokenizer, key=key, text=text, room=room, end=end)
    pieces = pieces.withColumn("task", F.spark_partition_id())
    pieces.write.option("compression", "zstd").parquet(folder)
    pieces = spark.read.schema(pieces.schema).parquet(folder)

    # A piece's rank among those of its length: pieces of earlier tasks come first.
    counts = pieces.groupBy("length", "task").agg(F.count("*").alias("n")).checkpoint()
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("length", "task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    total = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    # At most room patterns, each with few lengths, however many documents there are.
    schema = "length bigint, first bigint, end bigint, each bigint, position bigint"
    plan = F.broadcast(spark.createDataFrame(places(total, room), schema))

    rank = F.col("before") + F.col("nth")
    nth = F.col("rank") - F.col("first")
    position = F.col("position") + F.floor(nth / F.col("each")) * room + nth % F.col("each") * F.col("length")
    placed = (
        pieces.join(broadcast_if_small(before), ["length", "task"])
        .withColumn("rank", rank)
        .join(plan, "length")
        .where("rank >= first and rank < end")
        .withColumn("at", position)
    )
    # A piece that runs over the end of its sequence goes on in the next.
    fits = F.least(F.col("length"), room - F.col("at") % room).cast("int")
    cut = lambda skip, ids: F.struct((F.col("start") + skip).alias("start"), ids.alias("token_ids"), (F.col("at") + skip).alias("at"))
    whole = cut(F.lit(0), F.col("token_ids"))
    two = [cut(F.lit(0), F.slice("token_ids", F.lit(1), fits)), cut(fits, F.slice("token_ids", fits + 1, F.lit(room)))]
    parts = F.when(fits == F.col("length"), F.array(whole)).otherwise(F.array(*two))
    return placed.select("key", "doc_tokens", F.inline(parts)).select(
        F.col("key").alias(key),
        "start",
        F.size("token_ids").cast("long").alias("length"),
        "token_ids",
        "doc_tokens",
        F.floor(F.col("at") / room).alias("sequence_id"),
        (F.col("at") % room).alias("offset"),
    )
