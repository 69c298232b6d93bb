"""Reports over the daily readings: counts by state, day, regime and month,
top-k, data-quality summaries of the fetch log, and coverage of devices.

Every report starts from :func:`termica.operators.ingest.first_reading_per_station`
(one reading per station-day) or from the raw fetch log, and aggregates with
hash aggregates that combine on the map side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termica.functions import heat as H
from termica.functions import json as J
from termica.operators import ingest
from termica.operators.measures import heat_regime, measured, with_both_modes, with_heat
from termica.operators.sizing import broadcast_if_small
from termica.operators.stations import home_states


def _with_home_state(readings: DataFrame, catalog: DataFrame) -> DataFrame:
    return readings.join(broadcast_if_small(home_states(catalog), bound_by=catalog), "station_code", "left")


def heat_readings(fetches: DataFrame, mode: str = H.COMPAT) -> DataFrame:
    """Every station-day reading with measures, index and alert."""
    return with_heat(ingest.first_reading_per_station(fetches), mode)


def heat_index_regimes(fetches: DataFrame) -> DataFrame:
    readings = heat_regime(measured(ingest.first_reading_per_station(fetches)))
    return readings.groupBy("regime").agg(F.count(F.lit(1)).alias("readings"))


def regime_counts_by_state(catalog: DataFrame, fetches: DataFrame) -> DataFrame:
    readings = heat_regime(measured(ingest.first_reading_per_station(fetches)))
    return (
        _with_home_state(readings.select("station_code", "regime"), catalog)
        .groupBy("state", "regime")
        .agg(F.count(F.lit(1)).alias("readings"))
    )


def alert_counts_by_state_day(catalog: DataFrame, fetches: DataFrame, mode: str = H.COMPAT) -> DataFrame:
    readings = heat_readings(fetches, mode).select("station_code", "obs_day", "alert")
    return (
        _with_home_state(readings, catalog)
        .groupBy("state", "obs_day", "alert")
        .agg(F.count(F.lit(1)).alias("stations"))
    )


def imputation_summary(catalog: DataFrame, fetches: DataFrame) -> DataFrame:
    readings = measured(ingest.first_reading_per_station(fetches))
    flags = readings.select(
        "station_code",
        F.col("temp_mean").isNull().alias("mean_missing"),
        F.col("imputed"),
        F.col("imputable_failed"),
        F.array_contains("bad_fields", "TEMP_MED").alias("mean_junk"),
    )

    def n(c: str):
        return F.count_if(F.col(c)).alias(c)

    return _with_home_state(flags, catalog).groupBy("state").agg(
        F.count(F.lit(1)).alias("readings"),
        n("mean_missing"),
        n("imputed"),
        F.count_if(F.col("imputable_failed")).alias("not_imputable"),
        n("mean_junk"),
    )


def station_monthly_summary(fetches: DataFrame, mode: str = H.COMPAT) -> DataFrame:
    readings = heat_readings(fetches, mode)
    return (
        readings.withColumn("month", F.trunc("obs_day", "month"))
        .groupBy("station_code", "month")
        .agg(
            F.count(F.lit(1)).alias("reading_days"),
            F.count("heat_index_c").alias("index_days"),
            F.avg("heat_index_c").alias("avg_heat_index_c"),
            F.max("heat_index_c").alias("max_heat_index_c"),
            F.count_if(F.col("alert").isin(*H.DANGER_LEVELS)).alias("danger_days"),
            F.count_if(F.col("imputed")).alias("imputed_days"),
        )
    )


def hottest_station_days_top_k(
    catalog: DataFrame, fetches: DataFrame, k: int = 10, mode: str = H.COMPAT
) -> DataFrame:
    """Top ``k`` station-days per home state by heat index.

    ``row_number() <= k`` plans as a window group limit, which keeps only
    ``k`` rows per state in each task before the shuffle, so a state with most
    of the readings does not move them all to one task.
    """
    readings = heat_readings(fetches, mode).where(F.col("heat_index_c").isNotNull())
    with_state = _with_home_state(
        readings.select("station_code", "obs_day", "heat_index_c", "alert"), catalog
    ).where(F.col("state").isNotNull())
    w = Window.partitionBy("state").orderBy(
        F.col("heat_index_c").desc(), F.col("station_code").asc(), F.col("obs_day").asc()
    )
    ranked = with_state.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= F.lit(k))
    return ranked.select(
        "state", F.col("rank").cast("int").alias("rank"), "station_code", "obs_day", "heat_index_c", "alert"
    )


def device_coverage_by_state(catalog: DataFrame, registry: DataFrame) -> DataFrame:
    stations = catalog.select("station_code").distinct()
    devices = registry.select("station_code", F.lit(True).alias("has_device"))
    covered = stations.join(broadcast_if_small(devices), "station_code", "left")
    return (
        _with_home_state(covered, catalog)
        .groupBy("state")
        .agg(
            F.count(F.lit(1)).alias("stations"),
            F.count_if(F.coalesce(F.col("has_device"), F.lit(False))).alias("with_device"),
        )
        .withColumn("share", F.col("with_device") / F.col("stations"))
    )


def unrouted_stations(
    catalog: DataFrame, fetches: DataFrame, registry: DataFrame, state: str = "PE"
) -> DataFrame:
    listed = ingest.filter_stations_by_state(catalog, state).select("station_code")
    readings = ingest.first_reading_per_station(fetches).select("station_code", "obs_day")
    in_state = readings.join(broadcast_if_small(listed), "station_code", "left_semi")
    no_device = in_state.join(
        broadcast_if_small(registry.select("station_code")), "station_code", "left_anti"
    )
    return no_device.groupBy("station_code").agg(
        F.count(F.lit(1)).alias("reading_days"), F.max("obs_day").alias("last_day")
    )


def fetch_failure_summary(fetches: DataFrame) -> DataFrame:
    outcomes = ingest.split_failed_fetches(fetches)

    def n(outcome: str):
        return F.count_if(F.col("outcome") == F.lit(outcome)).alias(outcome)

    return outcomes.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("fetches"),
        n(ingest.USABLE),
        n(ingest.FETCH_FAILED),
        n(ingest.BAD_BODY),
        n(ingest.NO_READING),
        F.count_distinct("station_code").alias("stations"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
    )


def fetch_retry_resolution(fetches: DataFrame) -> DataFrame:
    """Attempts per requested station-day, the answer that counts, and revisions.

    One aggregation over the fetch log: aggregates over usable answers only
    see usable rows through ``when``, so the log is shuffled once.
    """
    outcomes = ingest.with_fetch_outcome(fetches)
    usable = F.col("outcome") == F.lit(ingest.USABLE)
    parsed = J.staged(
        outcomes,
        {"_texts": F.when(usable, J.object_texts(F.get(J.array_texts("body"), 0)))},
        {"fields": F.when(usable, F.struct(*[expr.alias(name) for name, expr in J.field_texts("_texts").items()]))},
    )
    per_day = parsed.groupBy("station_code", "request_day").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(usable).alias("usable_attempts"),
        F.count_distinct("run_id").alias("runs"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max(F.when(usable, F.struct("fetched_at", "fetch_id"))).alias("chosen"),
        F.count_distinct("fields").alias("versions"),
    )
    return per_day.select(
        "station_code",
        "request_day",
        "attempts",
        "usable_attempts",
        "runs",
        "first_fetched_at",
        F.col("chosen.fetch_id").alias("chosen_fetch_id"),
        F.col("chosen.fetched_at").alias("chosen_fetched_at"),
        (F.col("versions") > F.lit(1)).alias("revised"),
    )


def missing_readings_report(catalog: DataFrame, fetches: DataFrame) -> DataFrame:
    """Station-days of operating listed stations that have no usable reading.

    The calendar runs from the first to the last requested day. Each station
    expands only over its own operating days (``sequence`` + ``explode``), so
    the grid is built per station row rather than by a cross join.
    """
    span = fetches.agg(F.min("request_day").alias("lo"), F.max("request_day").alias("hi")).first()
    if span is None or span["lo"] is None:
        return _empty_missing(fetches)
    lo, hi = F.lit(span["lo"]), F.lit(span["hi"])
    stations = catalog.groupBy("station_code").agg(
        F.min("operating_since").alias("since"),
        F.count("operating_since").alias("dated"),
    )
    # A station operates on a day if all its dates are null or any is on or before it.
    start = F.when(F.col("dated") == F.lit(0), lo).otherwise(F.greatest(F.col("since"), lo))
    grid = stations.select(
        "station_code", F.explode(F.sequence(start, F.greatest(start, hi))).alias("obs_day")
    ).where(F.col("obs_day") <= hi)
    readings = ingest.first_reading_per_station(fetches).select("station_code", "obs_day")
    missing = grid.join(readings, ["station_code", "obs_day"], "left_anti")
    tried = fetches.groupBy("station_code", F.col("request_day").alias("obs_day")).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(F.col("http_status") == F.lit(200)).alias("answered"),
    )
    joined = missing.join(tried, ["station_code", "obs_day"], "left")
    reason = (
        F.when(F.col("attempts").isNull(), F.lit(ingest.NOT_FETCHED))
        .when(F.col("answered") > F.lit(0), F.lit(ingest.NO_READING))
        .otherwise(F.lit(ingest.FETCH_FAILED))
    )
    return joined.select(
        "station_code",
        "obs_day",
        reason.alias("reason"),
        F.coalesce(F.col("attempts"), F.lit(0)).cast("bigint").alias("attempts"),
    )


def _empty_missing(fetches: DataFrame) -> DataFrame:
    return fetches.limit(0).select(
        "station_code",
        F.col("request_day").alias("obs_day"),
        F.lit(None).cast("string").alias("reason"),
        F.lit(0).cast("bigint").alias("attempts"),
    )


def heat_index_audit(fetches: DataFrame) -> DataFrame:
    readings = with_both_modes(ingest.first_reading_per_station(fetches)).where(F.col("compat_c").isNotNull())
    return readings.select(
        "station_code",
        "obs_day",
        "temp_mean_c",
        "humidity_pct",
        "compat_c",
        "corrected_c",
        (F.col("compat_c") - F.col("corrected_c")).alias("difference_c"),
        "compat_alert",
        "corrected_alert",
        (F.col("compat_alert") != F.col("corrected_alert")).alias("alert_changed"),
    )


def compat_corrected_differences(fetches: DataFrame) -> DataFrame:
    audit = heat_index_audit(fetches)
    return audit.where((F.col("difference_c") != F.lit(0.0)) | F.col("alert_changed")).select(
        "station_code",
        "obs_day",
        "temp_mean_c",
        "humidity_pct",
        "compat_c",
        "corrected_c",
        "difference_c",
        "compat_alert",
        "corrected_alert",
    )


def approx_heat_index_quantiles_by_state(
    catalog: DataFrame, fetches: DataFrame, accuracy: int = 10000, mode: str = H.COMPAT
) -> DataFrame:
    """Approximate p50, p90 and p99 of the daily heat index per home state.

    ``percentile_approx`` keeps a mergeable quantile sketch per state, so
    tasks combine partial sketches instead of sorting a state's readings in
    one place; ``accuracy`` bounds the rank error at about n / accuracy.
    """
    readings = heat_readings(fetches, mode).where(F.col("heat_index_c").isNotNull())
    with_state = _with_home_state(readings.select("station_code", "heat_index_c"), catalog)
    q = F.percentile_approx("heat_index_c", [0.5, 0.9, 0.99], accuracy)
    return (
        with_state.groupBy("state")
        .agg(F.count(F.lit(1)).alias("readings"), q.alias("q"))
        .select("state", "readings", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))
    )


# Reference SQL (DuckDB): share of each home state's listed stations with a device.
DEVICE_COVERAGE_SQL = """
WITH norm AS (
  SELECT station_code, upper(trim(state, ' \t\n\r\f' || chr(11))) AS st FROM station_catalog
), counted AS (
  SELECT station_code, st, count(*) AS n FROM norm WHERE st IS NOT NULL GROUP BY station_code, st
), home AS (
  SELECT station_code, arg_min(st, (-n, st)) AS state FROM counted GROUP BY station_code
), stations AS (
  SELECT DISTINCT station_code FROM station_catalog
)
SELECT h.state,
       count(*)::BIGINT AS stations,
       count(d.station_code)::BIGINT AS with_device,
       count(d.station_code) / count(*) AS share
FROM stations s
LEFT JOIN home h USING (station_code)
LEFT JOIN device_registry d USING (station_code)
GROUP BY h.state
"""
