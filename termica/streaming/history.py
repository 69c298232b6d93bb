"""Every value that a station-day has had on the stream, and from when until when it was the latest.

All records are kept, not only those that changed a value: a record that comes late can
fall between two equal ones, and the second of them then changes the value back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from termica.operators.sequence import record_order

RECORD = ["shard_id", "sequence_number"]
VALUES = ["temp_mean_c", "humidity_pct", "heat_index_c"]
RECORD_COLUMNS = ["station_code", "obs_day", *RECORD, "published_at", *VALUES, "alert"]
SCHEMA = (
    "station_code string, obs_day date, version int, valid_from timestamp, valid_to timestamp, "
    "temp_mean_c double, humidity_pct double, heat_index_c double, alert string"
)


def distinct_records(records: DataFrame) -> DataFrame:
    """Each record once, as it may be read twice."""
    return records.dropDuplicates(RECORD)


def _changes(records: DataFrame, over: WindowSpec) -> DataFrame:
    """The records whose values differ from those of the record before them in the window; nulls are equal."""
    before = F.lag("_values").over(over)
    return records.withColumn("_same", before.isNotNull() & before.eqNullSafe(F.col("_values"))).where("not _same").drop("_same")


def versions(records: DataFrame) -> DataFrame:
    """The versions of each station-day, numbered from 1, given its accepted records.

    A record opens a version if its temperature, humidity or heat index differs from the
    record's before it; nulls are equal. The last version has no ``valid_to``. Copies of a
    record follow each other, so they open none. A station-day that is sent all day long is
    looked through hour by hour first, so that it isn't one task: what is left of an hour
    begins and ends with the same values as the whole hour.
    """
    placed = records.select(
        "station_code",
        "obs_day",
        "published_at",
        "alert",
        F.date_trunc("hour", "published_at").alias("_hour"),
        record_order().alias("_order"),
        F.struct(*VALUES).alias("_values"),
    )
    # The time stands first in the order of records; as a column of its own it is sorted faster.
    order = ["published_at", "_order"]
    day = Window.partitionBy("station_code", "obs_day").orderBy(*order)
    hour = Window.partitionBy("station_code", "obs_day", "_hour").orderBy(*order)
    return _changes(_changes(placed, hour), day).select(
        "station_code",
        "obs_day",
        F.row_number().over(day).alias("version"),
        F.col("published_at").alias("valid_from"),
        F.lead("published_at").over(day).alias("valid_to"),
        "_values.*",
        "alert",
    )


def known_at(history: DataFrame, instant: Column) -> DataFrame:
    """The version of each station-day that was the latest at ``instant``; none if nothing had arrived."""
    return history.where((F.col("valid_from") <= instant) & (F.col("valid_to").isNull() | (F.col("valid_to") > instant)))
