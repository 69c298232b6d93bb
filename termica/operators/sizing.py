"""Size checks before broadcasting a join side, and joins that shuffle few of the larger side's rows.

Station lists and device registries are dimensions: they grow with the number
of stations, not with the number of readings. They are still only broadcast
after their row count has been checked; above the bound the join falls back
to Spark's shuffle join, which adaptive execution may still turn into a
broadcast at run time if the side proves small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest row count broadcast to every executor. Dimension rows here are a few
# hundred bytes, so this keeps a broadcast well under 100 MB.
DEFAULT_MAX_BROADCAST_ROWS = 250_000


def broadcast_if_small(
    df: DataFrame, max_rows: int = DEFAULT_MAX_BROADCAST_ROWS, bound_by: DataFrame | None = None
) -> DataFrame:
    """``broadcast(df)`` when ``df`` has at most ``max_rows`` rows, else ``df`` unchanged.

    ``bound_by`` is a table with at least as many rows as ``df`` (the catalog
    a per-station summary is aggregated from, say); counting that plain scan
    is cheaper than running the aggregation only to count its result.
    """
    n = (bound_by if bound_by is not None else df).limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


#: Bits for each key in the table that :func:`may_match` looks keys up in: about one key in 16 is taken for another.
BITS_PER_KEY = 16
SLICE_BITS = 32_768


def may_match(rows: DataFrame, key: str, keys: DataFrame) -> DataFrame:
    """``rows`` with a column ``may_match``: true where ``keys`` has the row's ``key``, and for a few others.

    Only two bytes for each of the ``keys`` are broadcast, so wide rows needn't be
    shuffled to find out that they have no match.
    """
    slices = max(1, -(-keys.count() * BITS_PER_KEY // SLICE_BITS))
    hashed = F.xxhash64(key)
    slice_, bit = F.pmod(hashed, F.lit(slices)), F.pmod(F.xxhash64(hashed), F.lit(SLICE_BITS))
    table = keys.groupBy(slice_.alias("_slice")).agg(F.bitmap_construct_agg(bit).alias("_bits"))
    found = rows.withColumns({"_slice": slice_, "_bit": bit}).join(F.broadcast(table), "_slice", "left")
    byte = F.conv(F.hex(F.expr("substring(_bits, cast(_bit div 8 as int) + 1, 1)")), 16, 10).cast("int")
    held = F.coalesce(F.getbit(byte, (F.col("_bit") % 8).cast("int")) == 1, F.lit(False))
    return found.select(*rows.columns, held.alias("may_match"))


def join_few(rows: DataFrame, few: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """``rows.join(few, key, how)`` for wide ``rows`` of which few have a match; the others aren't shuffled.

    ``how`` is ``inner``, ``left`` or ``left_anti``. ``few`` is read more than once, so it should be stored.
    """
    if few.limit(DEFAULT_MAX_BROADCAST_ROWS + 1).count() <= DEFAULT_MAX_BROADCAST_ROWS:
        return rows.join(F.broadcast(few), key, how)
    marked = may_match(rows, key, few.select(key))
    joined = marked.where("may_match").drop("may_match").join(few, key, how)
    if how == "inner":
        return joined
    return joined.unionByName(marked.where("not may_match").drop("may_match"), allowMissingColumns=True)
