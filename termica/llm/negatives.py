"""Hard negatives for contrastive training, from exact inner products.

Components are turned into whole numbers, so scores are whole numbers too, and
neither ties nor the edges of a window depend on rounding. The products are
computed in a residue number system: modulo a small prime, a matrix product in
float32 stays below 2 ** 24 and is exact. A few primes together fix the signed
score, which the Chinese remainder theorem gives back.

Anchors are dealt into blocks and so are all rows; a task compares one block of
each. It first finds each anchor's positives, the best rows of its own label, and
then, for each positive, the best rows of other labels whose scores lie in a
window below the positive's.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termica.llm.vectors import matrix

#: Rows and anchors in a block, and anchors scored at a time.
BLOCK_ROWS = 8192
ANCHORS_AT_ONCE = 256
#: Columns multiplied before sums are reduced again.
COLUMNS = 1024
#: Scores stay below this, so that a hundred times a score fits in 64 bits.
MOST = 1 << 56
NONE = np.iinfo(np.int64).min


def moduli(width: int, largest: int) -> list[int]:
    """Primes for exact products of vectors of ``width`` whole components up to ``largest`` in size."""
    most = 2 * math.isqrt((1 << 23) // max(1, min(width, COLUMNS)))
    primes = (m for m in range(most, 2, -1) if all(m % d for d in range(2, math.isqrt(m) + 1)))
    chosen = [next(primes)]
    while math.prod(chosen) <= 2 * width * largest**2:
        chosen.append(next(primes))
    return chosen


def _centred(x: np.ndarray, modulus: int) -> np.ndarray:
    """The remainders of ``x`` that are nearest to zero."""
    half = modulus // 2
    return (x + half) % modulus - half


def exact_products(a: np.ndarray, b: np.ndarray, primes: list[int]) -> np.ndarray:
    """Inner products of whole-number rows of ``a`` and ``b``."""
    score, weight = np.zeros((len(a), len(b)), np.int64), 1
    for p in primes:
        left, right = (_centred(x, p).astype(np.float32) for x in (a, b))
        found = np.zeros(score.shape, np.float32)
        for at in range(0, a.shape[1], COLUMNS):
            found += left[:, at : at + COLUMNS] @ right[:, at : at + COLUMNS].T
            found -= np.float32(p) * np.rint(found / np.float32(p))
        # What the primes so far leave open is a multiple of their product.
        digit = (found.astype(np.int64) - score) % p * pow(weight, -1, p)
        score += _centred(digit, p) * weight
        weight *= p
    return score


def _best_of_label(anchors: np.ndarray, rows: np.ndarray, own: np.ndarray, primes: list[int], k: int) -> Iterator:
    """The ``k`` best rows of each anchor: anchor, row, score. Of equal scores the first rows count."""
    for at in range(0, len(anchors), ANCHORS_AT_ONCE):
        score = exact_products(anchors[at : at + ANCHORS_AT_ONCE], rows, primes)
        score[own[at : at + ANCHORS_AT_ONCE]] = NONE
        each = np.arange(len(score))
        for _ in range(min(k, len(rows))):
            best = score.argmax(axis=1)
            found = score[each, best]
            some = found > NONE
            yield at + each[some], best[some], found[some]
            score[each, best] = NONE


def hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    *,
    key: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
    positives: int = 5,
    negatives: int = 5,
    window: tuple[int, int] = (80, 100),
    scale: int = 256,
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    A component ``x`` counts as ``floor(scale * x)``, and a score is the inner
    product of two rows in these whole numbers; equal scores are ordered by key. The
    positives of an anchor (a row where ``is_anchor`` holds) are the ``positives``
    best other rows of its label. For each of them come the ``negatives`` best rows
    of other labels whose score is between ``window[0]`` and ``window[1]`` percent of
    the positive's; fewer if there are no more, so a positive with none gives no row.

    Rows with a null key or label take no part, nor do vectors that are null or
    empty, hold null or non-finite components, have another length than most, or are
    so large that scores might leave 64 bits. Keys should be unique. Columns other
    than the three named are read by ``is_anchor`` only.
    """
    value = F.col(vector)
    odd = F.exists(value, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    size = F.greatest(F.abs(F.array_max("vector")), F.abs(F.array_min("vector"))).cast("double")
    rows = (
        vectors.where(~odd & (F.size(value) > 0) & F.col(label).isNotNull() & F.col(key).isNotNull())
        .select(F.col(key).alias("id"), value.alias("vector"), F.col(label).alias("label"), is_anchor.alias("is_anchor"))
        .withColumn("size", size * scale + 1)
        .where(F.col("size") * F.col("size") * F.size("vector") < float(MOST))
    )
    widths = rows.groupBy(F.size("vector").alias("width")).agg(
        F.count("*").alias("rows"), F.count_if("is_anchor").alias("anchors"), F.max("size").alias("largest")
    )
    most = widths.orderBy(F.desc("rows"), "width").first()
    width, total, anchored, largest = most or (1, 0, 0, 1)
    primes = moduli(width, math.ceil(largest))
    rows = rows.where(F.size("vector") == width)

    deal = lambda n: F.pmod(F.xxhash64("id"), F.lit(max(1, -(-n // BLOCK_ROWS))))
    blocks = F.sequence(F.lit(0), F.lit(max(1, -(-anchored // BLOCK_ROWS)) - 1)).cast("array<bigint>")
    stored = rows.select("id", "vector", "label", deal(total).alias("block"), F.explode(blocks).alias("anchors"))
    every_block = F.explode(F.sequence(F.lit(0), F.lit(max(1, -(-total // BLOCK_ROWS)) - 1)).cast("array<bigint>"))
    anchors = rows.where("is_anchor").select("id", "vector", "label", deal(anchored).alias("anchors"))

    whole = lambda table: np.floor(matrix(table.column("vector")) * scale).astype(np.int64)
    schema = rows.schema
    id_type, label_type = (schema[c].dataType.simpleString() for c in ("id", "label"))

    def codes(a: pa.Table, b: pa.Table, column: str) -> tuple[np.ndarray, np.ndarray]:
        """Numbers for the values of a column, the same in both tables."""
        values = pa.chunked_array([*a.column(column).chunks, *b.column(column).chunks]).combine_chunks()
        found = values.dictionary_encode().indices.to_numpy()
        return found[: len(a)], found[len(a) :]

    def find_positives(anchors: pa.Table, held: pa.Table) -> pa.Table:
        held = held.sort_by("id")
        found = [np.zeros((3, 0), np.int64)]
        if len(anchors) and len(held):
            a, b = whole(anchors), whole(held)
            (my_id, its_id), (my_label, its_label) = codes(anchors, held, "id"), codes(anchors, held, "label")
            for one in np.unique(my_label):
                x, y = np.flatnonzero(my_label == one), np.flatnonzero(its_label == one)
                if len(y):
                    own = my_id[x][:, None] == its_id[y]
                    found += [np.array([x[i], y[j], s]) for i, j, s in _best_of_label(a[x], b[y], own, primes, positives)]
        i, j, score = np.concatenate(found, axis=1)
        return pa.table(
            {"anchor_id": anchors.column("id").take(i), "positive_id": held.column("id").take(j), "positive_score": score}
        )

    def find_negatives(wanted: pa.Table, held: pa.Table) -> pa.Table:
        held = held.sort_by("id")
        pairs, found, scores = [], [], []
        if len(wanted) and len(held):
            my_id, _ = codes(wanted, held, "id")
            my_label, its_label = codes(wanted, held, "label")
            limit = wanted.column("positive_score").to_numpy()
            # Each anchor has a row for each of its positives; it is scored once.
            _, first, owner = np.unique(my_id, return_index=True, return_inverse=True)
            a, b = whole(wanted.take(first)), whole(held)
            least, most = np.full(len(a), MOST), np.full(len(a), -MOST)
            np.minimum.at(least, owner, limit)
            np.maximum.at(most, owner, limit)
            pairs_of = np.split(np.argsort(owner, kind="stable"), np.cumsum(np.bincount(owner))[:-1])
            for at in range(0, len(a), ANCHORS_AT_ONCE):
                part = slice(at, at + ANCHORS_AT_ONCE)
                score = exact_products(a[part], b, primes)
                fits = (100 * score >= window[0] * least[part, None]) & (100 * score <= window[1] * most[part, None])
                i, j = np.nonzero(fits & (my_label[first[part]][:, None] != its_label))
                order = np.lexsort((j, -score[i, j], i))
                i, j = i[order], j[order]
                down = -score[i, j]
                begin = np.searchsorted(i, np.arange(len(score) + 1))
                for n in range(len(score)):
                    mine = down[begin[n] : begin[n + 1]]
                    for pair in pairs_of[at + n]:
                        # The window is a run of the sorted scores.
                        start = int(np.searchsorted(100 * mine, -window[1] * limit[pair]))
                        end = int(np.searchsorted(100 * mine, -window[0] * limit[pair], "right"))
                        end = min(end, start + negatives)
                        if end > start:
                            pairs.append(np.full(end - start, pair))
                            found.append(j[begin[n] + start : begin[n] + end])
                            scores.append(-mine[start:end])
        pairs, found, scores = (np.concatenate([np.zeros(0, np.int64), *x]) for x in (pairs, found, scores))
        of = wanted.take(pairs)
        return pa.table(
            {
                "anchor_id": of.column("id"),
                "positive_id": of.column("positive_id"),
                "positive_score": of.column("positive_score"),
                "negative_id": held.column("id").take(found),
                "negative_score": scores,
            }
        )

    # Columns are named anew, as both sides of a cogroup come from the same rows.
    by_block = lambda: stored.toDF(*stored.columns).groupBy("anchors", "block")
    in_order = lambda score, tie, *by: F.row_number().over(Window.partitionBy(*by).orderBy(F.desc(score), tie))
    pairs = (
        anchors.select("*", every_block.alias("block"))
        .groupBy("anchors", "block")
        .cogroup(by_block())
        .applyInArrow(find_positives, f"anchor_id {id_type}, positive_id {id_type}, positive_score bigint")
        .withColumn("rank", in_order("positive_score", "positive_id", "anchor_id"))
        .where(F.col("rank") <= positives)
        .select(F.col("anchor_id").alias("id"), "positive_id", "positive_score")
    )
    return (
        anchors.join(pairs, "id")
        .select("*", every_block.alias("block"))
        .groupBy("anchors", "block")
        .cogroup(by_block())
        .applyInArrow(
            find_negatives,
            f"anchor_id {id_type}, positive_id {id_type}, positive_score bigint, negative_id {id_type}, negative_score bigint",
        )
        .withColumn("rank", in_order("negative_score", "negative_id", "anchor_id", "positive_id"))
        .where(F.col("rank") <= negatives)
        .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
    )
