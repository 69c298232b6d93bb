"""Learned jobs over the daily readings: next-day forecast and anomaly flags.

Both learn from the station-day readings with Spark's own tools: the
forecast fits a linear model with ``pyspark.ml`` (a distributed
least-squares fit), and the anomaly flags learn each station's usual values
as medians and median absolute deviations from mergeable quantile sketches.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termica.functions import heat as H
from termica.functions.numbers import round2
from termica.operators import ingest
from termica.operators.fence import fence
from termica.operators.measures import with_heat

FEATURES = ("h0", "h1", "t0", "r0", "season_sin", "season_cos")


def _daily_features(readings: DataFrame) -> DataFrame:
    """Per station-day: today's and yesterday's index, mean, humidity, season, and tomorrow's index."""
    w = Window.partitionBy("station_code").orderBy("obs_day")
    base = readings.select("station_code", "obs_day", "heat_index_c", "temp_mean_c", "humidity_pct")
    lagged = base.withColumns(
        {
            "_prev_day": F.lag("obs_day").over(w),
            "_prev_h": F.lag("heat_index_c").over(w),
            "_next_day": F.lead("obs_day").over(w),
            "_next_h": F.lead("heat_index_c").over(w),
        }
    )
    doy = F.dayofyear("obs_day").cast("double") * F.lit(2 * 3.141592653589793 / 365.25)
    return lagged.select(
        "station_code",
        "obs_day",
        F.col("heat_index_c").alias("h0"),
        F.when(F.datediff("obs_day", "_prev_day") == F.lit(1), F.col("_prev_h")).alias("h1"),
        F.col("temp_mean_c").alias("t0"),
        F.col("humidity_pct").alias("r0"),
        F.sin(doy).alias("season_sin"),
        F.cos(doy).alias("season_cos"),
        F.when(F.datediff("_next_day", "obs_day") == F.lit(1), F.col("_next_h")).alias("label"),
    )


def next_day_alert_forecast(fetches: DataFrame, holdout_fraction: float = 0.2, mode: str = H.CORRECTED) -> DataFrame:
    """Forecast of each station's next-day index and alert from every reading with an index.

    The model is fitted on the earlier days and scored on the last
    ``holdout_fraction`` of days; rows carry the actual next-day values where
    they are known and ``holdout`` marks the days the model never saw. Where no two
    days follow each other nothing can be learned, and the predictions are null.
    """
    readings = with_heat(ingest.first_reading_per_station(fetches), mode).where(F.col("heat_index_c").isNotNull())
    feats = _daily_features(readings)
    feats = feats.withColumn("h1", F.coalesce("h1", "h0")).where(F.col("t0").isNotNull() & F.col("r0").isNotNull())
    # Finding the cut, fitting and scoring each go through these; the answers are parsed once.
    feats = feats.checkpoint()
    cut_day = feats.agg(F.percentile_approx("obs_day", 1.0 - holdout_fraction, 10000).alias("c")).first()["c"]
    holdout = F.col("obs_day") >= F.lit(cut_day) if cut_day is not None else F.lit(False)
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    train = assembler.transform(feats.where(~holdout & F.col("label").isNotNull()))
    if train.isEmpty():
        scored = feats.withColumn("_p", F.lit(None).cast("double"))
    else:
        model = LinearRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=50).fit(train)
        scored = model.transform(assembler.transform(feats)).withColumn("_p", round2(F.col("prediction")))
    scored = fence(scored.select("station_code", "obs_day", "_p", "label", holdout.alias("holdout")))
    return scored.select(
        "station_code",
        "obs_day",
        F.date_add("obs_day", 1).alias("forecast_day"),
        F.col("_p").alias("predicted_heat_index_c"),
        H.alert_level("_p", mode).alias("predicted_alert"),
        F.col("label").alias("actual_heat_index_c"),
        F.when(F.col("label").isNotNull(), H.alert_level("label", mode)).alias("actual_alert"),
        "holdout",
    )


def forecast_accuracy(forecast: DataFrame) -> DataFrame:
    """Held-out error of a forecast: rows, RMSE of the index and share of alerts right."""
    held = forecast.where(F.col("holdout") & F.col("actual_heat_index_c").isNotNull())
    return held.agg(
        F.count(F.lit(1)).alias("rows"),
        F.sqrt(F.avg(F.pow(F.col("predicted_heat_index_c") - F.col("actual_heat_index_c"), 2))).alias("rmse"),
        F.avg((F.col("predicted_alert") == F.col("actual_alert")).cast("double")).alias("alert_accuracy"),
    )


# Sensor limits outside which a daily value is implausible whatever the station.
PLAUSIBLE = {"temp_min": -40.0, "temp_max": 60.0, "humidity_min": 0.0, "humidity_max": 100.0}


def reading_anomaly_flags(fetches: DataFrame, z_limit: float = 3.5, accuracy: int = 1000) -> DataFrame:
    """Station-day readings whose mean temperature or humidity is implausible.

    A value is flagged when it is outside sensor limits, when the minimum is
    above the maximum, or when its robust z-score against the station's own
    median and median absolute deviation exceeds ``z_limit``.
    """
    from termica.operators.measures import measured

    readings = measured(ingest.first_reading_per_station(fetches)).select(
        "station_code", "obs_day", "temp_mean_c", "temp_min_c", "temp_max_c", "humidity_pct"
    )
    medians = readings.groupBy("station_code").agg(
        F.percentile_approx("temp_mean_c", 0.5, accuracy).alias("t_med"),
        F.percentile_approx("humidity_pct", 0.5, accuracy).alias("r_med"),
    )
    dev = readings.join(medians, "station_code").withColumns(
        {"_td": F.abs(F.col("temp_mean_c") - F.col("t_med")), "_rd": F.abs(F.col("humidity_pct") - F.col("r_med"))}
    )
    mads = dev.groupBy("station_code").agg(
        F.percentile_approx("_td", 0.5, accuracy).alias("t_mad"),
        F.percentile_approx("_rd", 0.5, accuracy).alias("r_mad"),
    )
    scored = dev.join(mads, "station_code").withColumns(
        {
            "temp_z": F.when(F.col("t_mad") > 0, F.lit(0.6745) * (F.col("temp_mean_c") - F.col("t_med")) / F.col("t_mad")),
            "humidity_z": F.when(F.col("r_mad") > 0, F.lit(0.6745) * (F.col("humidity_pct") - F.col("r_med")) / F.col("r_mad")),
        }
    )
    p = PLAUSIBLE
    flags = F.array(
        F.when((F.col("temp_mean_c") < p["temp_min"]) | (F.col("temp_mean_c") > p["temp_max"]), F.lit("temp_out_of_range")),
        F.when((F.col("humidity_pct") < p["humidity_min"]) | (F.col("humidity_pct") > p["humidity_max"]), F.lit("humidity_out_of_range")),
        F.when(F.col("temp_min_c") > F.col("temp_max_c"), F.lit("min_above_max")),
        F.when(F.abs("temp_z") > F.lit(z_limit), F.lit("temp_unusual")),
        F.when(F.abs("humidity_z") > F.lit(z_limit), F.lit("humidity_unusual")),
    )
    out = scored.withColumn("flags", F.filter(flags, lambda x: x.isNotNull()))
    return out.select(
        "station_code",
        "obs_day",
        "temp_mean_c",
        "humidity_pct",
        "temp_z",
        "humidity_z",
        "flags",
        (F.size("flags") > F.lit(0)).alias("is_anomaly"),
    )


def forecast_accuracy_by_state(forecast: DataFrame, home: DataFrame) -> DataFrame:
    """Held-out forecast error per home state: rows, RMSE of the index, share of alerts right."""
    held = forecast.where(F.col("holdout") & F.col("actual_heat_index_c").isNotNull()).join(home, "station_code", "left")
    return held.groupBy("state").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sqrt(F.avg(F.pow(F.col("predicted_heat_index_c") - F.col("actual_heat_index_c"), 2))).alias("rmse"),
        F.avg((F.col("predicted_alert") == F.col("actual_alert")).cast("double")).alias("alert_accuracy"),
    )
