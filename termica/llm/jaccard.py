"""Exact Jaccard join of texts on word shingles, as a join in a metric space.

One minus the Jaccard similarity is a distance. Texts that aren't near each
other are at a distance of almost 1 from one another, and so from any text taken
as a pivot; cells around such pivots would share all their members. The first
pivots are therefore small sets of shingles. A text's shingles are dealt by hash
into parts of a few each. Two texts within the wanted distance differ in few
shingles, so all but a few parts are the same in both, and of just one part more
than can differ, one is shared. Those that fewest other texts are likely to hold
are taken: several shingles, with rare words. Unlike a single shingle, such a
part is hardly ever shared by chance, however many texts there are, so groups of
texts don't grow together as a corpus grows.

Texts that meet in a part form groups, and within a group texts are pivots:
each member goes to the cell of its nearest pivot and, by the triangle
inequality, to all cells whose pivot is not farther by more than twice the
wanted distance. Cells are split again while that makes them smaller, and what
is left is compared directly, except for texts that are already connected. No
link that connects two groups is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termica.llm.components import connected_components
from termica.llm.words import U64, WordHasher, commonness_of, mix, shingles, word_commonness
from termica.operators.sizing import join_few, may_match

#: A group with more shingles or texts than this is joined in pairs of blocks, each about half as large.
GROUP_SHINGLES = 4_000_000
GROUP_TEXTS = 16_000
#: Cells of up to this many texts are compared directly.
SMALL_CELL = 64
PIVOTS = 8


def _shingle_sets(texts: pa.Array, hasher: WordHasher, common: np.ndarray, k: int) -> Iterator[np.ndarray]:
    """Each text's distinct shingles in pivot order: 8 bits for the rarest word's commonness, then the hash."""
    for words in hasher(texts):
        rank = commonness_of(words.hashes, common)
        for a, b in zip(words.ends[:-1], words.ends[1:]):
            hashed = shingles(words.hashes[a:b], k)
            rarest = rank[a : a + len(hashed)]
            for i in range(1, b - a - len(hashed) + 1):
                rarest = np.minimum(rarest, rank[a + i : a + i + len(hashed)])
            keys = (rarest.astype(U64) << U64(56)) | (hashed >> U64(8))
            keys.sort()
            yield keys[np.append(True, keys[1:] != keys[:-1])] if len(keys) else keys


def meeting_keys(keys: np.ndarray, percent: int) -> np.ndarray:
    """Numbers of which two texts share one at least if they link and aren't equal, from their distinct shingles."""
    n = len(keys)
    # Texts that link with this one differ from it in no more shingles than this.
    differ = (100 - percent) * n // percent
    if not differ:
        return keys[:0]
    out, rarity = [], U64(255) - (keys >> U64(56))
    # Parts must be alike in both texts, so their number goes by a power of two; a larger text may be of a later one.
    for power in range(n.bit_length(), (100 * n // percent).bit_length() + 1):
        parts = -(-(4 << power) * (100 - percent) // (3 * percent))
        part = (((keys >> U64(24)) & U64(0xFFFFFFFF)) * U64(parts)) >> U64(32)
        order = np.argsort(part)
        part = part[order]
        starts = np.flatnonzero(np.append(True, part[1:] != part[:-1]))
        rare = np.minimum(np.add.reduceat(rarity[order], starts), U64(4095))
        held = mix(np.add.reduceat(mix(keys + U64(power))[order], starts))
        held = ((U64(4095) - rare) << U64(52)) | (held >> U64(12))
        held.sort()
        out.append(held[: differ + 1])
        if len(held) <= differ:
            # All parts may differ if the other text has as few, so those texts also meet in their rarest shingles.
            out.append(keys[: n - (percent * n + 99) // 100 + 1])
    return np.unique(np.concatenate(out))


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, arrays)]).astype(np.int32)
    return pa.ListArray.from_arrays(ends, np.concatenate([*arrays, np.zeros(0, U64)]).view(np.int64))


class Group:
    """Texts that may be near each other, as sets of shingles, with the components found so far."""

    def __init__(self, sets: list[np.ndarray], percent: int) -> None:
        self.percent, self.reach = percent, 1 - percent / 100
        self.sizes = np.array([len(s) for s in sets])
        shingle = np.concatenate(sets)
        order = np.argsort(shingle).astype(np.int32)
        shingle = shingle[order]
        code = np.zeros(len(shingle), np.int32)
        np.cumsum(shingle[1:] != shingle[:-1], out=code[1:])
        del shingle
        spread = np.bincount(code)
        # Shingles of a single text count for its size only.
        held = spread[code] > 1
        order, code = order[held], code[held]
        self.spread = spread[spread > 1]
        code = (np.cumsum(spread > 1, dtype=np.int32) - 1)[code]
        self.held = np.zeros(len(self.spread), bool)
        # For each shingle, the texts that hold it; for each text, its shingles.
        self.holders = np.repeat(np.arange(len(sets), dtype=np.int32), self.sizes)[order]
        self.first = np.cumsum(self.spread) - self.spread
        by_text = np.argsort(self.holders, kind="stable")
        self.common = np.bincount(self.holders, minlength=len(sets))
        self.sets = np.split(code[by_text], np.cumsum(self.common)[:-1])
        self.labels = np.arange(len(sets))

    def holding(self, pivot: int) -> np.ndarray:
        """The texts that hold shingles of ``pivot``, once for each of them."""
        mine = self.sets[pivot]
        spread = self.spread[mine]
        within = np.arange(spread.sum()) - np.repeat(np.cumsum(spread) - spread, spread)
        return self.holders[np.repeat(self.first[mine], spread) + within]

    def shared(self, pivot: int, others: np.ndarray) -> np.ndarray:
        """How many shingles of ``pivot`` each of the ``others`` has, from whichever side there is less to read."""
        mine = self.sets[pivot]
        if self.spread[mine].sum() < self.common[others].sum():
            return np.bincount(self.holding(pivot), minlength=len(self.sets))[others]
        self.held[mine] = True
        found = self.held[np.concatenate([self.sets[i] for i in others])]
        self.held[mine] = False
        ends = np.cumsum(np.append(False, found), dtype=np.int64)[np.append(0, np.cumsum(self.common[others]))]
        return ends[1:] - ends[:-1]

    def link(self, pivot: int, others: np.ndarray, shared: np.ndarray) -> None:
        union = self.sizes[pivot] + self.sizes[others] - shared
        for label in np.unique(self.labels[others[100 * shared >= self.percent * union]]):
            self.labels[self.labels == label] = self.labels[pivot]

    def join(self, members: np.ndarray) -> None:
        if len(members) > SMALL_CELL:
            pivots = members[np.linspace(0, len(members) - 1, PIVOTS).astype(int)]
            away = np.empty((PIVOTS, len(members)))
            for i, pivot in enumerate(pivots):
                shared = self.shared(pivot, members)
                self.link(pivot, members, shared)
                away[i] = 1 - shared / (self.sizes[pivot] + self.sizes[members] - shared)
            cells = away <= away.min(axis=0) + 2 * self.reach + 1e-9
            if cells.sum(axis=1).max() < 0.7 * len(members):
                for cell in cells:
                    self.join(members[cell])
                return
        place = np.full(len(self.sets), -1)
        place[members] = np.arange(len(members))
        for at, pivot in enumerate(members):
            rest, shared = members[at + 1 :], None
            if self.spread[self.sets[pivot]].sum() < len(rest):
                # Few texts have anything in common with this one, so only those are looked at.
                rest, shared = np.unique(self.holding(pivot), return_counts=True)
                later = place[rest] > at
                rest, shared = rest[later], shared[later]
            small, large = np.minimum(self.sizes[rest], self.sizes[pivot]), np.maximum(self.sizes[rest], self.sizes[pivot])
            able = (self.labels[rest] != self.labels[pivot]) & (100 * small >= self.percent * large)
            rest = rest[able]
            if len(rest):
                self.link(pivot, rest, self.shared(pivot, rest) if shared is None else shared[able])


def jaccard_components(
    docs: DataFrame, *, key: str = "doc_id", text: str = "text", words: int = 5, percent: int = 80
) -> DataFrame:
    """``key, n_shingles, component_id`` for each row: the smallest key reachable by links.

    Two texts link when their sets of ``words``-word shingles have a Jaccard
    similarity of ``percent`` / 100 or more. Words are split at ASCII white space,
    with A-Z in lower case. A text of fewer words has one shingle, all of it; an
    empty or null text has none and links with nothing. Rows with equal keys
    count as one text for linking; a null key is its own component. Only the two
    named columns are read.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    common = spark.sparkContext.broadcast(word_commonness(docs, "text"))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            n, sums, squares = [], [], []
            for keys in _shingle_sets(batch.column(1), hasher, common.value, words):
                n.append(len(keys))
                sums.append(keys.sum(dtype=U64))
                squares.append((keys * keys).sum(dtype=U64))
            columns = [pa.array(n, pa.int64()), *(pa.array(np.array(x, U64).view(np.int64)) for x in (sums, squares))]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["id", "n", *same[1:]])

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            found = [meeting_keys(keys, percent) for keys in _shingle_sets(batch.column(0), hasher, common.value, words)]
            rows = pa.array(np.repeat(np.arange(len(found)), [len(x) for x in found]))
            places = pa.array(np.concatenate([*found, np.zeros(0, U64)]).view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column(1).take(rows), places], ["id", "place"])

    id_type = docs.schema["id"].dataType.simpleString()
    # Equal sets are one text, known by its smallest key.
    same = ["n", "sum", "sum_squares"]
    seen = docs.mapInArrow(measure, f"id {id_type}, n bigint, sum bigint, sum_squares bigint").checkpoint()
    firsts = seen.where("n > 0").groupBy(*same).agg(F.min("id").alias("first")).checkpoint()

    # A few copies may come along, which does no harm.
    distinct = may_match(docs, "id", firsts.select(F.col("first").alias("id"))).where("may_match")
    places = distinct.select("text", "id").mapInArrow(meet, f"id {id_type}, place bigint").where("id is not null")
    least = F.min("id").over(Window.partitionBy("place"))
    meetings = places.select(least.alias("a"), F.col("id").alias("b")).where("a != b")
    groups = connected_components(meetings).select(F.col("node").alias("id"), "component")

    # Groups too large for one task are joined as all pairs of their blocks.
    share = F.greatest(F.sum("n") / GROUP_SHINGLES, F.count("*") / GROUP_TEXTS)
    blocks = F.when(share <= 1, 1).otherwise(F.ceil(2 * share)).cast("long").alias("blocks")
    blocks = groups.join(seen.select("id", "n"), "id").groupBy("component").agg(blocks)
    members = groups.join(blocks, "component").select(
        "id", "component", "blocks", F.pmod(F.xxhash64("id"), F.col("blocks")).alias("block")
    ).checkpoint()

    def as_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            sets = list(_shingle_sets(batch.column("text"), hasher, common.value, words))
            rest = ["id", "component", "blocks", "block"]
            yield pa.RecordBatch.from_arrays([*map(batch.column, rest), _lists(sets)], [*rest, "shingles"])

    def join_group(table: pa.Table) -> pa.Table:
        sets = [np.asarray(s.values).view(U64) for s in table.column("shingles")]
        group = Group(sets, percent)
        group.join(np.argsort(group.sizes, kind="stable"))
        ids = table.column("id")
        return pa.table({"a": ids, "b": ids.take(pa.array(group.labels))})

    sets = join_few(docs, members, "id").mapInArrow(
        as_sets, f"id {id_type}, component {id_type}, blocks bigint, block bigint, shingles array<bigint>"
    )
    other = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)).alias("other")
    links = (
        sets.select("*", other)
        .groupBy("component", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
        .applyInArrow(join_group, f"a {id_type}, b {id_type}")
    )
    linked = connected_components(links).withColumnRenamed("node", "first")
    found = firsts.join(linked, "first", "left").select(*same, F.coalesce("component", "first").alias("component"))
    return seen.select("id", *same).join(found, same, "left").select(
        F.col("id").alias(key), F.col("n").alias("n_shingles"), F.coalesce("component", "id").alias("component_id")
    )
