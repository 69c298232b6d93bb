"""Ordering helpers for per-station sequences of stream records.

One station can hold a large share of all records (a station re-sent all day
long), so a window partitioned by station alone would put that share in one
task. :func:`previous_in_order` splits each station's sequence into buckets
(for example arrival days), looks back within a bucket with a window, and
carries the last value of the previous non-empty bucket across the boundary
from a one-row-per-bucket summary. Every window then holds at most one
bucket of one station, or one station's bucket summaries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def sequence_order(seq: Column) -> Column:
    """A sortable form of a decimal sequence number of any length.

    Leading zeros are dropped and the length sorts first, so ``"10"`` comes
    after ``"9"`` without casting to a bounded integer type.
    """
    digits = F.regexp_replace(seq, r"^0+(?=.)", "")
    return F.struct(F.length(digits).alias("len"), digits.alias("digits"))


def record_order(published_at: str = "published_at", seq: str = "sequence_number", shard: str = "shard_id") -> Column:
    """Arrival order of records: published_at, then sequence number as an integer, then shard."""
    return F.struct(
        F.col(published_at).alias("t"), sequence_order(F.col(seq)).alias("s"), F.col(shard).alias("shard")
    )


def previous_in_order(
    df: DataFrame, key: str, order: str, bucket: str, values: list[str], prefix: str = "prev_"
) -> DataFrame:
    """Add ``prefix + v`` for each value column: the value of the previous row of
    the same ``key`` in ``order`` (a sortable column), null for the first row.

    ``bucket`` must be a column that does not decrease along ``order`` (a day
    of the order's timestamp, say).
    """
    payload = F.struct(*[F.col(v).alias(v) for v in values])
    w_in = Window.partitionBy(key, bucket).orderBy(order)
    within = df.withColumn("_payload", payload).withColumn("_prev", F.lag("_payload").over(w_in))
    last = df.groupBy(key, bucket).agg(F.max_by(payload, F.col(order)).alias("_last"))
    w_b = Window.partitionBy(key).orderBy(bucket)
    carry = last.withColumn("_carry", F.lag("_last").over(w_b)).select(key, bucket, "_carry")
    joined = within.join(carry, [key, bucket], "left")
    prev = F.coalesce(F.col("_prev"), F.col("_carry"))
    return joined.withColumns({f"{prefix}{v}": prev.getField(v) for v in values}).drop(
        "_payload", "_prev", "_carry"
    )


def join_latest(left: DataFrame, right: DataFrame, key: str, at: str, right_at: str, values: list[str]) -> DataFrame:
    """``left`` with ``right_at`` and ``values`` of the latest row of ``right`` with its ``key`` that isn't later than ``at``.

    They are null where there is none, and for null keys. Both sides are cut into
    days: a row looks back within its day, and beyond that to a summary with one row
    for each key and day. So a busy key is spread over as many groups as it has days.
    """
    micros = F.unix_micros("_at")
    day = (micros - F.pmod(micros, F.lit(86_400_000_000))).alias("_day")
    found = F.struct(right_at, *values)
    events = right.where(F.col(key).isNotNull() & F.col(right_at).isNotNull()).select(
        key, F.col(right_at).alias("_at"), found.alias("_found")
    )
    rows = left.select(key, F.col(at).alias("_at"), F.struct(*left.columns).alias("_row"))
    both = rows.unionByName(events, allowMissingColumns=True).select("*", day)
    # What happened at the same instant counts, so it comes first.
    within = Window.partitionBy(key, "_day").orderBy("_at", F.col("_row").isNotNull())
    earlier = Window.partitionBy(key).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    # Structs are compared by their first field, the time.
    days = both.groupBy(key, "_day").agg(F.max("_found").alias("_last"))
    days = days.select(key, "_day", F.max("_last").over(earlier).alias("_before"))
    near = both.withColumn("_near", F.last("_found", ignorenulls=True).over(within)).where("_row is not null")
    latest = F.coalesce("_near", "_before")
    return near.join(days, [key, "_day"], "left").select("_row.*", *[latest.getField(c).alias(c) for c in (right_at, *values)])
