"""Exact near-duplicate embeddings by dual traversal of cover trees.

Vectors are scaled to length one, where a cosine of at least ``c`` is a distance
of at most ``sqrt(2 - 2c)``. A cover tree holds them in nested levels: the nodes
of a level are farther apart than its radius, the radius halves from level to
level, and a node's descendants lie within twice the radius of its level. Two
trees are walked down together; a pair of nodes is dropped as soon as the
distance of their vectors exceeds the wanted one by more than their covering
radii. What is left at the bottom are exactly the wanted pairs.

Each label's vectors are dealt into blocks of bounded size, and each pair of a
label's blocks is one group for Spark, so no label has to fit in a task.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termica.llm.components import connected_components
from termica.llm.vectors import matrix, unit, usable

#: Vectors in a block.
BLOCK_ROWS = 4096
#: Distances computed at a time.
PAIRS_AT_ONCE = 1 << 20
CENTRES_AT_ONCE = 256
#: Room for rounding; pairs this close to the limit are settled by their cosine.
SLACK = 1e-6


class Level(NamedTuple):
    """Nodes of one level: their vectors, how far their descendants reach, and their children in the next."""

    rows: np.ndarray
    reach: np.ndarray
    children: list[np.ndarray]


def cover_tree(points: np.ndarray, smallest: float) -> list[Level]:
    """Levels from a root of radius 2 down to radius ``smallest``, then the vectors themselves."""
    parent = np.zeros(len(points), np.int64)
    tops, radius = [np.zeros(1, np.int64)], 2.0
    owners = [parent]
    while radius > smallest:
        radius /= 2
        nodes: list[int] = []
        owner = np.empty(len(points), np.int64)
        order = np.argsort(owners[-1], kind="stable")
        first = np.searchsorted(owners[-1][order], np.arange(len(tops[-1]) + 1))
        for node, top in enumerate(tops[-1]):
            # The node itself stays a node; others become one where none is near enough.
            mine = order[first[node] : first[node + 1]]
            left = np.append(top, mine[mine != top])
            while len(left):
                batch = left[:CENTRES_AT_ONCE]
                near = points[batch] @ points[left].T >= 1 - radius**2 / 2
                near[np.arange(len(batch)), np.arange(len(batch))] = True
                taken, centres = np.zeros(len(batch), bool), []
                for i in range(len(batch)):
                    if not taken[i]:
                        centres.append(i)
                        taken |= near[i, : len(batch)]
                near = near[centres]
                covered = near.any(axis=0)
                owner[left[covered]] = len(nodes) + near.argmax(axis=0)[covered]
                nodes.extend(batch[centres])
                left = left[~covered]
        tops.append(np.array(nodes))
        owners.append(owner)
    tops.append(np.arange(len(points)))
    owners.append(tops[-1])
    levels = []
    for depth, rows in enumerate(tops):
        away = np.linalg.norm(points - points[rows[owners[depth]]], axis=1)
        reach = np.zeros(len(rows))
        np.maximum.at(reach, owners[depth], away)
        children: list[np.ndarray] = []
        if depth + 1 < len(tops):
            # Children are nested: each lies, with all that it covers, under one node.
            above = np.empty(len(tops[depth + 1]), np.int64)
            above[owners[depth + 1]] = owners[depth]
            order = np.argsort(above, kind="stable")
            children = np.split(order, np.searchsorted(above[order], np.arange(1, len(rows))))
        levels.append(Level(rows, reach, children))
    return levels


def near_pairs(left: np.ndarray, right: np.ndarray, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of a ``left`` and a ``right`` unit vector with this cosine or more."""
    limit = math.sqrt(max(0.0, 2 - 2 * cosine)) + SLACK
    tree = cover_tree(left, limit)
    trees = [tree, tree if right is left else cover_tree(right, limit)]
    a, b = np.zeros(1, np.int64), np.zeros(1, np.int64)
    for (up, down), (up2, down2) in zip(zip(trees[0], trees[0][1:]), zip(trees[1], trees[1][1:])):
        kept: list[tuple[np.ndarray, np.ndarray]] = []
        # Pairs with one left node share its children, so they are expanded and measured as blocks.
        order = np.argsort(a, kind="stable")
        nodes, first = np.unique(a[order], return_index=True)
        for node, partners in zip(nodes, np.split(b[order], first[1:])):
            mine = up.children[node]
            others = np.concatenate([up2.children[p] for p in partners])
            step = max(1, PAIRS_AT_ONCE // len(others))
            for i in range(0, len(mine), step):
                rows = mine[i : i + step]
                product = left[down.rows[rows]] @ right[down2.rows[others]].T
                bound = limit + down.reach[rows][:, None] + down2.reach[others]
                x, y = np.nonzero(2 - 2 * product <= bound * bound)
                kept.append((rows[x], others[y]))
        a, b = (np.concatenate([k[i] for k in kept]) if kept else np.zeros(0, np.int64) for i in (0, 1))
    exact = np.einsum("ij,ij->i", left[a], right[b]) >= cosine
    return a[exact], b[exact]


def near_duplicate_vectors(
    vectors: DataFrame, *, key: str = "vec_id", vector: str = "embedding", label: str = "label", cosine: float = 0.98
) -> DataFrame:
    """``key, n_links, component_id, kept`` for each row of ``vectors``.

    Rows link when their labels are equal and their cosine, in double precision,
    is ``cosine`` or more. ``n_links`` counts linked rows, ``component_id`` is the
    smallest key reachable by links, and ``kept`` marks the rows that have it as
    their key. A null label links with nothing, nor do vectors that are null,
    empty, zero, of another length than others compared with them, or hold null or
    non-finite components. Keys should be unique: links of rows with equal keys are
    added up. Only the three named columns are read.
    """
    rows = vectors.select(F.col(key).alias("id"), F.col(vector).alias("vector"), F.col(label).alias("label"))
    width = F.size("vector").alias("width")
    sound = rows.where(usable("vector") & F.col("label").isNotNull() & F.col("id").isNotNull())

    # Equal vectors are compared once, with how many there are.
    equal = sound.groupBy("label", "vector").agg(F.min("id").alias("first"), F.count("*").alias("copies"))
    equal = equal.select("label", "vector", width, "first", "copies").checkpoint()
    blocks = equal.groupBy("label", "width").agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("blocks"))
    dealt = equal.join(F.broadcast(blocks), ["label", "width"]).withColumn(
        "block", F.pmod(F.xxhash64("first"), F.col("blocks"))
    )
    id_type = rows.schema["id"].dataType.simpleString()

    def join_blocks(key: tuple, table: pa.Table) -> pa.Table:
        low, high = key[2].as_py(), key[3].as_py()
        points = unit(matrix(table.column("vector")))
        block, copies = table.column("block").to_numpy(), table.column("copies").to_numpy()
        x, y = np.flatnonzero(block == low), np.flatnonzero(block == high)
        left = points[x]
        right = left if low == high else points[y]
        a, b = near_pairs(left, right, cosine) if len(x) and len(y) else (x[:0], y[:0])
        a, b = x[a], y[b]
        if low == high:
            a, b = a[a < b], b[a < b]
        # A row for each vector and its number of links here, then one for each link that is needed to connect.
        n = np.bincount(a, copies[b], len(points)) + np.bincount(b, copies[a], len(points))
        label = np.arange(len(points))
        while True:
            least = label.copy()
            np.minimum.at(least, a, label[b])
            np.minimum.at(least, b, label[a])
            least = least[least]
            if (least == label).all():
                break
            label = least
        ids = table.column("first")
        linked = pa.array(n > 0)
        found = pa.table({"a": ids, "b": ids.take(pa.array(label)), "n": n.astype(np.int64)})
        return found.filter(linked)

    other = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)).alias("other")
    links = (
        dealt.select("*", other)
        .groupBy("label", "width", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
        .applyInArrow(join_blocks, f"a {id_type}, b {id_type}, n bigint")
        .checkpoint()
    )
    components = connected_components(links).withColumnRenamed("node", "first")
    counts = links.groupBy(F.col("a").alias("first")).agg(F.sum("n").alias("n"))
    classes = (
        equal.join(counts, "first", "left")
        .join(components, "first", "left")
        .select(
            F.col("label"),
            F.col("vector"),
            (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "first").alias("component_id"),
        )
    )
    member = usable("vector") & F.col("label").isNotNull() & F.col("id").isNotNull()
    return (
        rows.withColumn("member", member)
        .alias("r")
        .join(classes.alias("c"), F.expr("r.member and r.label = c.label and r.vector = c.vector"), "left")
        .select(
            F.col("r.id").alias(key),
            F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
            F.coalesce("component_id", "id").alias("component_id"),
            F.coalesce(F.coalesce("component_id", "id") == F.col("id"), F.lit(True)).alias("kept"),
        )
    )
