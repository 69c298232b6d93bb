"""Shuffle records into training shards with a two-pass external shuffle.

First pass: a seeded hash scatters records uniformly into buckets small enough
for memory. Second pass: each bucket is one task, which shuffles its records
with Fisher-Yates (Spark's ``shuffle``). Buckets laid end to end are a random
order of all records; dealing that order round the shards makes their row
counts differ by one at most.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Buckets up to this many send their offsets (16 bytes each) by broadcast.
MAX_BROADCAST_BUCKETS = 1_000_000


def shuffle_to_shards(
    records: DataFrame,
    shards: int,
    *,
    size: Column,
    key: str = "doc_id",
    seed: int = 29,
    bucket_bytes: int = 32 << 20,
) -> DataFrame:
    """``records`` with ``shard`` (0 to ``shards`` - 1) and ``slot``, its gapless place in the shard.

    ``size`` is a record's bytes, null counting as 0; it only sets the number of
    buckets. The order depends on ``key``, ``seed`` and the records' total size,
    so equal texts are scattered like any others, and runs agree where keys are
    unique. Repeated or null keys share a bucket and each keep a slot of their
    own. Input columns named ``shard`` or ``slot`` are replaced.
    """
    records = records.drop("shard", "slot")
    total = records.agg(F.sum(size)).first()[0] or 0
    buckets = max(1, math.ceil(total / bucket_bytes))
    bucket = F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(buckets)).cast("int")

    counts = records.groupBy(bucket.alias("_bucket")).agg(F.count("*").alias("n"))
    start = F.sum("n").over(Window.orderBy("_bucket")) - F.col("n")
    starts = counts.select("_bucket", start.alias("_start"))
    if buckets <= MAX_BROADCAST_BUCKETS:
        starts = F.broadcast(starts)

    shuffled = (
        records.select(bucket.alias("_bucket"), F.struct("*").alias("_record"))
        .repartitionById(buckets, F.col("_bucket"))
        .sortWithinPartitions("_bucket", F.xxhash64(F.col(f"_record.{key}")), f"_record.{key}")
        .groupBy("_bucket")
        .agg(F.shuffle(F.collect_list("_record"), F.lit(seed)).alias("_records"))
    )
    place = F.col("_start") + F.col("_at")
    return (
        shuffled.join(starts, "_bucket")
        .select("_start", F.posexplode("_records").alias("_at", "_record"))
        .select(
            "_record.*",
            F.pmod(place, F.lit(shards)).cast("int").alias("shard"),
            F.floor(place / F.lit(shards)).alias("slot"),
        )
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write each shard to its own ``shard=N`` folder, in slot order within each file, compressed with Zstandard."""
    ordered = sharded.repartition("shard").sortWithinPartitions("shard", "slot")
    ordered.write.partitionBy("shard").parquet(path, compression="zstd")
