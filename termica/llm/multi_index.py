"""Approximate nearest neighbours with an inverted multi-index.

Each half of a unit vector is quantised by its own codebook, so ``k`` centroids a
half make ``k * k`` cells. For a query, cells are visited in order of the summed
distance of its halves to the cell's two centroids; a heap yields that order
without sorting all cells. Visiting stops once the cells hold the wanted share of
all vectors, and the vectors in them are ranked by their exact cosine.

Codebooks are fitted on a bounded sample; every vector is indexed. Cells with many
vectors are split into chunks and the queries are dealt into blocks; each chunk is
searched for one block at a time.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termica.llm.vectors import matrix, unit, usable

#: The codebooks are fitted on about this many vectors, chosen by a hash of their key.
SAMPLE_ROWS = 20_000
#: Vectors searched at a time, and queries that they are searched for.
CHUNK_ROWS = 8192


def codebook(points: np.ndarray, k: int, rounds: int = 12, seed: int = 5) -> np.ndarray:
    """Centroids of ``points`` by Lloyd's algorithm; as many as there are distinct points, if fewer than ``k``."""
    distinct = np.unique(points, axis=0)
    k = min(k, len(distinct))
    centres = distinct[np.random.default_rng(seed).choice(len(distinct), k, replace=False)]
    for _ in range(rounds):
        nearest = distances(points, centres).argmin(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, points)
        n = np.bincount(nearest, minlength=k)[:, None]
        centres = np.where(n > 0, sums / np.maximum(n, 1), centres)
    return centres


def distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distances of each point to each centre."""
    return (points**2).sum(axis=1)[:, None] - 2 * points @ centres.T + (centres**2).sum(axis=1)


def cells_in_order(first: np.ndarray, second: np.ndarray) -> Iterator[tuple[int, int]]:
    """Pairs of centroids by the sum of their distances, smallest first."""
    rows, columns = np.argsort(first), np.argsort(second)
    heap = [(first[rows[0]] + second[columns[0]], 0, 0)]
    while heap:
        _, i, j = heapq.heappop(heap)
        yield rows[i], columns[j]
        # (i, j) leads to (i, j + 1), and the first of a row to the next row, so each pair comes up once.
        if j + 1 < len(columns):
            heapq.heappush(heap, (first[rows[i]] + second[columns[j + 1]], i, j + 1))
        if j == 0 and i + 1 < len(rows):
            heapq.heappush(heap, (first[rows[i + 1]] + second[columns[0]], i + 1, 0))


def nearest_vectors(
    vectors: DataFrame,
    is_query: Column,
    *,
    key: str = "vec_id",
    vector: str = "embedding",
    k: int = 5,
    centroids: int = 16,
    share: float = 0.6,
) -> DataFrame:
    """``query_id, rank, key, score``: the ``k`` nearest rows found for each row where ``is_query`` holds.

    Nearness is the cosine in double precision, ties going to the smaller key; a
    row is never its own neighbour. ``share`` is the part of all vectors that is
    ranked for a query: more finds more of the true neighbours. Where the cells in
    reach hold fewer than ``k`` others, more are visited. Rows with a null key take
    no part, nor do vectors that are null, empty, zero, or hold null or non-finite
    components; vectors must have one length, that of most. Columns other than the
    two named are read by ``is_query`` only.
    """
    spark = vectors.sparkSession
    rows = vectors.select(
        F.col(key).alias("id"), F.col(vector).alias("vector"), F.coalesce(is_query, F.lit(False)).alias("is_query")
    ).where(usable("vector") & F.col("id").isNotNull())
    widths = rows.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), "width").limit(1).collect()
    width, total = (widths[0]["width"], widths[0]["count"]) if widths else (2, 0)
    rows = rows.where(F.size("vector") == width)
    half = max(1, width // 2)

    sampled = F.pmod(F.xxhash64(F.lit(3), "id"), F.lit(1 << 20)) < (1 << 20) * min(1.0, SAMPLE_ROWS / max(total, 1))
    sample = matrix(rows.where(sampled).select("vector").toArrow().column(0)) if total else np.zeros((0, width))
    sample = unit(sample) if len(sample) else np.eye(1, width)
    books = spark.sparkContext.broadcast([codebook(part, centroids) for part in (sample[:, :half], sample[:, half:])])

    def to_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                points, (one, two) = unit(matrix(batch.column("vector"))), books.value
                near = [distances(p, c).argmin(axis=1) for p, c in ((points[:, :half], one), (points[:, half:], two))]
                cell = pa.array((near[0] * len(two) + near[1]).astype(np.int32))
                yield pa.RecordBatch.from_arrays([*batch.columns, cell], [*batch.schema.names, "cell"])

    fields = f"id {vectors.schema[key].dataType.simpleString()}, vector {vectors.schema[vector].dataType.simpleString()}"
    indexed = rows.mapInArrow(to_cells, f"{fields}, is_query boolean, cell int").checkpoint()
    counts = indexed.groupBy("cell").agg(F.count("*").alias("rows"), F.count_if("is_query").alias("queries")).collect()
    filled = {r["cell"]: r["rows"] for r in counts}
    blocks = max(1, -(-sum(r["queries"] for r in counts) // CHUNK_ROWS))
    sizes = spark.sparkContext.broadcast(filled)
    wanted = max(k + 1, share * total)

    def to_visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            points, (one, two) = unit(matrix(batch.column("vector"))), books.value
            visits = []
            for a, b in zip(distances(points[:, :half], one), distances(points[:, half:], two)):
                cells, found = [], 0
                for i, j in cells_in_order(a, b):
                    size = sizes.value.get(int(i * len(two) + j), 0)
                    if size:
                        cells.append(int(i * len(two) + j))
                        found += size
                    if found >= wanted:
                        break
                visits.append(cells)
            columns = [batch.column("id"), batch.column("vector"), pa.array(visits, pa.list_(pa.int32()))]
            yield pa.RecordBatch.from_arrays(columns, ["id", "vector", "cells"])

    # Chunks of a cell: as many as keep each within CHUNK_ROWS.
    chunks = spark.createDataFrame([(c, -(-n // CHUNK_ROWS)) for c, n in filled.items()], "cell int, chunks int")
    chunk = F.pmod(F.xxhash64("id"), F.col("chunks")).cast("int").alias("chunk")
    block = F.pmod(F.xxhash64(F.lit(7), "id"), F.lit(blocks)).cast("int").alias("block")
    every_block = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block")
    stored = indexed.join(F.broadcast(chunks), "cell").select("cell", chunk, every_block, "id", "vector")
    queries = (
        indexed.where("is_query")
        .select("id", "vector")
        .mapInArrow(to_visit, f"{fields}, cells array<int>")
        .select("id", "vector", F.explode("cells").alias("cell"))
        .join(F.broadcast(chunks), "cell")
        .select("cell", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)).alias("chunk"), block, "id", "vector")
    )

    def search(wanted: pa.Table, held: pa.Table) -> pa.Table:
        ids, scores, owners = [], [], []
        if wanted.num_rows and held.num_rows:
            queries, points = unit(matrix(wanted.column("vector"))), unit(matrix(held.column("vector")))
            order = np.argsort(held.column("id").to_numpy(), kind="stable")
            names, query_names = held.column("id").to_numpy()[order], wanted.column("id").to_numpy()
            for at in range(0, len(queries), 512):
                cosine = queries[at : at + 512] @ points[order].T
                cosine[query_names[at : at + 512][:, None] == names] = -np.inf
                # In order of key, so equal scores keep the smaller keys.
                best = np.argsort(-cosine, axis=1, kind="stable")[:, :k]
                found = np.take_along_axis(cosine, best, axis=1)
                row, column = np.nonzero(np.isfinite(found))
                owners.append(query_names[at + row])
                ids.append(names[best[row, column]])
                scores.append(found[row, column])
        types = [wanted.schema.field("id").type, held.schema.field("id").type, pa.float64()]
        parts = [pa.array(np.concatenate(x) if x else [], t) for x, t in zip((owners, ids, scores), types)]
        return pa.table(dict(zip(("query_id", "id", "score"), parts)))

    id_type = vectors.schema[key].dataType.simpleString()
    found = (
        queries.groupBy("cell", "chunk", "block")
        .cogroup(stored.groupBy("cell", "chunk", "block"))
        .applyInArrow(search, f"query_id {id_type}, id {id_type}, score double")
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(key), "score")
