"""Heat from hourly observations, and how well forecasts warned of it.

All jobs use the corrected index and contiguous bands, since they compare
places and forecasts rather than reproduce the service's own report. Hourly
rows and forecasts are aggregated per station or per state and day on the map
side first, so no group is gathered whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termica.functions import heat as H
from termica.operators.fence import fence
from termica.operators.ingest import local_date
from termica.operators.measures import classify_heat_alerts, compute_heat_index
from termica.operators.sequence import join_latest
from termica.operators.sizing import broadcast_if_small
from termica.operators.stations import home_states
from termica.plans.reports import heat_readings

#: Degree-hour columns and the index, in degrees C, above which they count.
THRESHOLDS = {"caution_dh": 27.0, "extreme_caution_dh": 32.0, "danger_dh": 41.0, "extreme_danger_dh": 54.0}


def _number(column: str) -> Column:
    """The column with NaN read as missing."""
    return F.when(~F.isnan(column), F.col(column))


def _is_danger() -> Column:
    return F.col("alert").isin(*H.DANGER_LEVELS)


def _with_corrected_heat(df: DataFrame) -> DataFrame:
    """Add ``heat_index_c`` and ``alert`` from ``temp_mean_c`` and ``humidity_pct``."""
    indexed = fence(compute_heat_index(df, H.CORRECTED), df.columns)
    return classify_heat_alerts(indexed, H.CORRECTED)


def current_hours(hourly: DataFrame) -> DataFrame:
    """Each station's hours once, with the values of their highest revision, even where these are null."""
    values = F.struct(_number("temp_c").alias("t"), _number("humidity_pct").alias("r"))
    latest = hourly.groupBy("station_code", "observed_at").agg(F.max_by(values, "revision").alias("v"))
    return latest.select(
        "station_code",
        "observed_at",
        local_date(F.col("observed_at")).alias("obs_day"),
        F.col("v.t").alias("temp_mean_c"),
        F.col("v.r").alias("humidity_pct"),
    )


def station_heat_exposure(hourly: DataFrame) -> DataFrame:
    """Degree-hours above each alert threshold per station and local calendar month."""
    hours = _with_corrected_heat(current_hours(hourly)).withColumn("month", F.trunc("obs_day", "month"))
    h = F.col("heat_index_c")
    return hours.groupBy("station_code", "month").agg(
        F.count(h).alias("hours"),
        *[F.sum(F.when(h > low, h - low).otherwise(0.0)).alias(name) for name, low in THRESHOLDS.items()],
    )


def alert_current_conditions(enriched: DataFrame, hourly: DataFrame) -> DataFrame:
    """Each accepted record's alert, beside how hot its station was when the record arrived.

    A record describes the day before, so the latest hour observed until its arrival
    tells whether the alert still holds. Hours without an index are passed over.
    Records read twice count once; where a station has no hour yet, its columns are null.
    """
    records = enriched.where("error IS NULL").dropDuplicates(["shard_id", "sequence_number"])
    records = records.select("shard_id", "sequence_number", "station_code", "published_at", "temp_mean_c", "humidity_pct")
    columns = ["shard_id", "sequence_number", "station_code", "published_at", "alert"]
    hours = _with_corrected_heat(current_hours(hourly)).where("heat_index_c IS NOT NULL").select(
        "station_code",
        "observed_at",
        F.col("heat_index_c").alias("current_index_c"),
        F.col("alert").alias("current_alert"),
    )
    alerts = _with_corrected_heat(records).select(*columns)
    current = ["current_index_c", "current_alert"]
    return join_latest(alerts, hours, "station_code", "published_at", "observed_at", current)


def gap_filled_heat_alerts(fetches: DataFrame, hourly: DataFrame, min_hours: int = 18) -> DataFrame:
    """Index and alert per station-day, from hourly means where the daily summary gives no index.

    A day needs ``min_hours`` hours with both values. Both sources meet in one
    aggregation that prefers the daily row, so neither is read twice.
    """
    values = ["hours", "temp_mean_c", "humidity_pct", "heat_index_c", "alert"]
    daily = heat_readings(fetches, H.CORRECTED).withColumns({"source": F.lit("daily"), "hours": F.lit(None).cast("long")})
    complete = current_hours(hourly).where("temp_mean_c IS NOT NULL AND humidity_pct IS NOT NULL")
    means = complete.groupBy("station_code", "obs_day").agg(
        F.count(F.lit(1)).alias("hours"),
        F.avg("temp_mean_c").alias("temp_mean_c"),
        F.avg("humidity_pct").alias("humidity_pct"),
    )
    filled = _with_corrected_heat(means.where(F.col("hours") >= min_hours)).withColumn("source", F.lit("hourly"))
    columns = ["station_code", "obs_day", "source", *values]
    both = daily.select(*columns).unionByName(filled.select(*columns)).where("heat_index_c IS NOT NULL")
    chosen = both.groupBy("station_code", "obs_day").agg(F.min_by(F.struct("source", *values), "source").alias("r"))
    return chosen.select("station_code", "obs_day", "r.*")


def forecast_alerts(forecasts: DataFrame) -> DataFrame:
    """``station_code, issued_day, target_day, alert`` of each forecast that gives an alert, copies once."""
    once = forecasts.dropDuplicates(["station_code", "issued_day", "target_day"]).withColumns(
        {"temp_mean_c": _number("temp_mean_c"), "humidity_pct": _number("humidity_pct")}
    )
    alerts = _with_corrected_heat(once).where(F.col("alert") != H.NO_LEVEL)
    return alerts.select("station_code", "issued_day", "target_day", "alert")


def observed_alerts(fetches: DataFrame) -> DataFrame:
    """``station_code, obs_day, alert`` of each reading that gives an alert."""
    return heat_readings(fetches, H.CORRECTED).where(F.col("alert") != H.NO_LEVEL).select("station_code", "obs_day", "alert")


def forecast_danger_skill(fetches: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Hits, misses and false alarms of danger forecasts by days ahead."""
    seen = observed_alerts(fetches).select("station_code", F.col("obs_day").alias("target_day"), _is_danger().alias("seen"))
    told = forecast_alerts(forecasts).withColumn("told", _is_danger())
    counts = (
        told.join(seen, ["station_code", "target_day"])
        .groupBy(F.datediff("target_day", "issued_day").alias("days_ahead"))
        .agg(
            F.count_if(F.expr("seen AND told")).alias("hits"),
            F.count_if(F.expr("seen AND NOT told")).alias("misses"),
            F.count_if(F.expr("NOT seen AND told")).alias("false_alarms"),
            F.count_if(F.expr("NOT seen AND NOT told")).alias("quiet"),
        )
    )
    return counts.withColumns(
        {
            "detection_rate": F.expr("hits / nullif(hits + misses, 0)"),
            "false_alarm_share": F.expr("false_alarms / nullif(hits + false_alarms, 0)"),
        }
    )


def _danger_groups(alerts: DataFrame, *keys: str) -> DataFrame:
    """The groups in which at least a tenth of the alerts are danger."""
    counted = alerts.groupBy(*keys).agg(F.count_if(_is_danger()).alias("_danger"), F.count(F.lit(1)).alias("_all"))
    return counted.where("10 * _danger >= _all").select(*keys)


def state_alert_lead_time(catalog: DataFrame, fetches: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Per state and run of danger days, how long before its start forecasts raised danger for that day."""
    home = broadcast_if_small(home_states(catalog), bound_by=catalog)
    days = _danger_groups(observed_alerts(fetches).join(home, "station_code"), "state", "obs_day")
    # Consecutive days less their rank give the same date. One row per state and day reaches the window.
    rank = F.row_number().over(Window.partitionBy("state").orderBy("obs_day"))
    waves = (
        days.withColumn("_run", F.date_sub("obs_day", rank))
        .groupBy("state", "_run")
        .agg(F.min("obs_day").alias("start_day"), F.max("obs_day").alias("end_day"))
    )
    raised = _danger_groups(forecast_alerts(forecasts).join(home, "station_code"), "state", "issued_day", "target_day")
    warned = raised.where("issued_day < target_day").groupBy("state", F.col("target_day").alias("start_day")).agg(
        F.min("issued_day").alias("_first"), F.count(F.lit(1)).alias("warned_days")
    )
    return waves.join(warned, ["state", "start_day"], "left").select(
        "state",
        "start_day",
        "end_day",
        F.datediff("start_day", "_first").alias("lead_days"),
        F.coalesce("warned_days", F.lit(0)).cast("long").alias("warned_days"),
    )
