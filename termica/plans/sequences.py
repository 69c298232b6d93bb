"""Day-by-day sequences of a station's readings: heat-wave spells and alert changes.

A station has at most one reading per day, so a window over one station's
readings holds at most one row per calendar day of the data; a busy station
cannot grow it beyond that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termica.functions import heat as H
from termica.operators import ingest
from termica.operators.measures import with_heat


def heat_wave_spells(fetches: DataFrame, min_days: int = 3, mode: str = H.COMPAT) -> DataFrame:
    """Maximal runs of consecutive hot days (extreme caution or worse) of at least ``min_days``.

    Consecutive days share ``obs_day - row_number()`` within a station, the
    usual gaps-and-islands grouping; a missing day or a cooler alert breaks
    the run.
    """
    hot = with_heat(ingest.first_reading_per_station(fetches), mode).where(F.col("alert").isin(*H.HOT_LEVELS))
    w = Window.partitionBy("station_code").orderBy("obs_day")
    grouped = hot.select("station_code", "obs_day", "heat_index_c").withColumn(
        "_island", F.date_sub(F.col("obs_day"), F.row_number().over(w).cast("int"))
    )
    spells = grouped.groupBy("station_code", "_island").agg(
        F.min("obs_day").alias("start_day"),
        F.max("obs_day").alias("end_day"),
        F.max("heat_index_c").alias("max_heat_index_c"),
    )
    spells = spells.withColumn("days", (F.datediff("end_day", "start_day") + F.lit(1)).cast("int"))
    return spells.where(F.col("days") >= F.lit(min_days)).select(
        "station_code", "start_day", "end_day", "days", "max_heat_index_c"
    )


def alert_transitions(fetches: DataFrame, mode: str = H.COMPAT) -> DataFrame:
    """Each change of a station's alert from one reported day to its next reported day."""
    readings = with_heat(ingest.first_reading_per_station(fetches), mode).select("station_code", "obs_day", "alert")
    w = Window.partitionBy("station_code").orderBy("obs_day")
    prev = readings.withColumns(
        {"prev_day": F.lag("obs_day").over(w), "prev_alert": F.lag("alert").over(w)}
    )
    changed = prev.where(F.col("prev_day").isNotNull() & (F.col("alert") != F.col("prev_alert")))
    return changed.select(
        "station_code",
        "obs_day",
        "alert",
        "prev_day",
        "prev_alert",
        F.datediff("obs_day", "prev_day").cast("int").alias("gap_days"),
    )


# Rank of each alert level; N/A has no rank and never counts as a rise.
ALERT_RANK = {H.NORMAL: 0, H.CAUTION: 1, H.EXTREME_CAUTION: 2, H.DANGER: 3, H.EXTREME_DANGER: 4}


def alert_escalations(fetches: DataFrame, min_levels: int = 2, mode: str = H.COMPAT) -> DataFrame:
    """Readings whose alert is at least ``min_levels`` above the station's previous reported day.

    Built on :func:`alert_transitions`; ``N/A`` on either side is not a level here.
    """
    rank = F.create_map(*[x for k, v in ALERT_RANK.items() for x in (F.lit(k), F.lit(v))])
    changes = alert_transitions(fetches, mode).withColumns(
        {"_r": F.try_element_at(rank, F.col("alert")), "_p": F.try_element_at(rank, F.col("prev_alert"))}
    )
    rises = changes.withColumn("levels", (F.col("_r") - F.col("_p")).cast("int"))
    return rises.where(F.col("levels") >= F.lit(min_levels)).select(
        "station_code", "obs_day", "prev_day", "prev_alert", "alert", "levels", "gap_days"
    )
