"""Named jobs over a folder of landed tables.

Each function takes a ``SparkSession`` and ``root``, the folder holding
``station_catalog.parquet``, ``device_registry.parquet``,
``daily_fetches.parquet`` and ``stream_records.parquet``, and returns the
job's result as a DataFrame. Parameters have the service's defaults: state
``PE``, the ``compat`` formula, and ``as_of`` 2024-01-16 12:00 UTC, a day
inside the landed span.

Jobs that write (landing, publishing, delivery, streams) put their output in
a fresh folder under the session's ``spark.checkpoint.dir`` and return what
they read back from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termica.functions import heat as H
from termica.functions.json import TEXT_COLUMNS
from termica.operators import envelopes as E
from termica.operators import ingest
from termica.operators import measures as M
from termica.plans import consumer, daily, delivery, exposure, heat_map, landing, learned, redelivery, reports, sequences
from termica.session import run_dir
from termica.sources import tables as T
from termica.sources import telemetry, weather_service

DEFAULT_AS_OF = "2024-01-16 12:00:00"
DEFAULT_STATE = "PE"


# ---------------------------------------------------------------- daily report


def daily_heat_alerts(
    spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, state: str = DEFAULT_STATE, mode: str = H.COMPAT
) -> DataFrame:
    """Yesterday's heat index and alert for each listed station of ``state``."""
    return daily.daily_heat_alerts(
        T.station_catalog(spark, root), T.daily_fetches(spark, root), as_of, state, mode
    )


def daily_heat_alerts_corrected(
    spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, state: str = DEFAULT_STATE
) -> DataFrame:
    """The daily report with the published humid adjustment and contiguous bands."""
    return daily_heat_alerts(spark, root, as_of, state, H.CORRECTED)


def heat_alert_backfill(
    spark: SparkSession, root: str, state: str = DEFAULT_STATE, mode: str = H.COMPAT
) -> DataFrame:
    """The daily report for every day of the data at once."""
    return daily.heat_alert_backfill(T.station_catalog(spark, root), T.daily_fetches(spark, root), state, mode)


# ---------------------------------------------------------------- stations


def station_catalog_scan(spark: SparkSession, root: str, station_type: str = "T") -> DataFrame:
    """One station list (``T`` automatic or ``M`` conventional) with its declared schema."""
    return ingest.station_catalog_scan(T.station_catalog(spark, root), station_type)


def filter_stations_by_state(spark: SparkSession, root: str, state: str = DEFAULT_STATE) -> DataFrame:
    """Catalog entries of one state, matched exactly."""
    return ingest.filter_stations_by_state(T.station_catalog(spark, root), state)


def union_station_catalogs(spark: SparkSession, root: str) -> DataFrame:
    """The automatic list followed by the conventional list, repeats kept."""
    catalog = T.station_catalog(spark, root)
    return ingest.union_station_catalogs(
        ingest.station_catalog_scan(catalog, "T"), ingest.station_catalog_scan(catalog, "M")
    )


def device_coverage_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Share of each home state's listed stations that have a telemetry device."""
    return reports.device_coverage_by_state(T.station_catalog(spark, root), T.device_registry(spark, root))


# ---------------------------------------------------------------- fetch log


def select_previous_day(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, tz: str = ingest.SAO_PAULO) -> DataFrame:
    """Requests for the local day before ``as_of``."""
    return ingest.select_previous_day(T.daily_fetches(spark, root), as_of, tz)


def split_failed_fetches(spark: SparkSession, root: str) -> DataFrame:
    """Every request with its outcome: usable, fetch_failed, bad_body or no_reading."""
    return ingest.split_failed_fetches(T.daily_fetches(spark, root)).select(
        "fetch_id", "station_code", "request_day", "http_status", "outcome"
    )


def daily_readings_scan(spark: SparkSession, root: str) -> DataFrame:
    """Every element of every JSON-array answer, with its position."""
    return ingest.daily_readings_scan(T.daily_fetches(spark, root))


def project_readings(spark: SparkSession, root: str) -> DataFrame:
    """Object elements of every answer, reduced to the six fields the heat job uses."""
    return ingest.project_readings(ingest.daily_readings_scan(T.daily_fetches(spark, root)))


def first_reading_per_station(spark: SparkSession, root: str) -> DataFrame:
    """One raw reading per station-day: element 0 of the latest usable answer."""
    return ingest.first_reading_per_station(T.daily_fetches(spark, root)).select(
        "station_code", "obs_day", "fetch_id", *TEXT_COLUMNS
    )


def join_station_readings(spark: SparkSession, root: str) -> DataFrame:
    """Every catalog entry paired with its station's readings."""
    readings = ingest.first_reading_per_station(T.daily_fetches(spark, root)).select(
        "station_code", "obs_day", "fetch_id"
    )
    catalog = T.station_catalog(spark, root).select("station_code", "station_type", "state")
    return ingest.join_station_readings(catalog, readings).select(
        "station_code", "station_type", "state", "obs_day", "fetch_id"
    )


def fetch_failure_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per producer run: requests, outcomes, stations and the arrival span."""
    return reports.fetch_failure_summary(T.daily_fetches(spark, root))


def fetch_retry_resolution(spark: SparkSession, root: str) -> DataFrame:
    """Per requested station-day: attempts, the answer that counts, revisions."""
    return reports.fetch_retry_resolution(T.daily_fetches(spark, root))


def missing_readings_report(spark: SparkSession, root: str) -> DataFrame:
    """Station-days of operating listed stations without a usable reading."""
    return reports.missing_readings_report(T.station_catalog(spark, root), T.daily_fetches(spark, root))


def unrouted_stations(spark: SparkSession, root: str, state: str = DEFAULT_STATE) -> DataFrame:
    """Stations of ``state`` that report readings but have no telemetry device."""
    return reports.unrouted_stations(
        T.station_catalog(spark, root), T.daily_fetches(spark, root), T.device_registry(spark, root), state
    )


# ---------------------------------------------------------------- measures and heat


def _readings(spark: SparkSession, root: str) -> DataFrame:
    return ingest.first_reading_per_station(T.daily_fetches(spark, root))


def coerce_measures(spark: SparkSession, root: str) -> DataFrame:
    """The four measures of every reading as numbers, with the junk fields named."""
    return M.coerce_measures(_readings(spark, root)).select(
        "station_code", "obs_day", "temp_mean_c", "temp_min_c", "temp_max_c", "humidity_pct", "bad_fields"
    )


def impute_mean_temperature(spark: SparkSession, root: str) -> DataFrame:
    """The daily mean, filled from the extremes where it is missing."""
    return M.impute_mean_temperature(M.coerce_measures(_readings(spark, root))).select(
        "station_code", "obs_day", "temp_mean_c", "imputed", "imputable_failed"
    )


def convert_temperatures(spark: SparkSession, root: str) -> DataFrame:
    """Mean, minimum and maximum of every reading in degrees Fahrenheit."""
    df = M.convert_temperatures(M.impute_mean_temperature(M.coerce_measures(_readings(spark, root))))
    return df.select("station_code", "obs_day", "temp_mean_f", "temp_min_f", "temp_max_f")


def compute_heat_index(spark: SparkSession, root: str, mode: str = H.COMPAT) -> DataFrame:
    """Rounded heat index in degrees C of every reading."""
    return reports.heat_readings(T.daily_fetches(spark, root), mode).select(
        "station_code", "obs_day", "heat_index_c"
    )


def compute_heat_index_corrected(spark: SparkSession, root: str) -> DataFrame:
    """Heat index of every reading with the published humid-air adjustment."""
    return compute_heat_index(spark, root, H.CORRECTED)


def classify_heat_alerts(spark: SparkSession, root: str, mode: str = H.COMPAT) -> DataFrame:
    """Alert level of every reading from its rounded index."""
    return reports.heat_readings(T.daily_fetches(spark, root), mode).select(
        "station_code", "obs_day", "heat_index_c", "alert"
    )


def classify_heat_alerts_corrected(spark: SparkSession, root: str) -> DataFrame:
    """Alert level of every reading with contiguous bands and the corrected index."""
    return classify_heat_alerts(spark, root, H.CORRECTED)


def heat_index_regimes(spark: SparkSession, root: str) -> DataFrame:
    """Readings per formula case."""
    return reports.heat_index_regimes(T.daily_fetches(spark, root))


def regime_counts_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Readings per home state and formula case."""
    return reports.regime_counts_by_state(T.station_catalog(spark, root), T.daily_fetches(spark, root))


def heat_index_audit(spark: SparkSession, root: str) -> DataFrame:
    """Both formulas side by side on every reading with an index."""
    return reports.heat_index_audit(T.daily_fetches(spark, root)).drop("temp_mean_c", "humidity_pct")


def compat_corrected_differences(spark: SparkSession, root: str) -> DataFrame:
    """Readings whose index or alert changes under the corrected formula and bands."""
    return reports.compat_corrected_differences(T.daily_fetches(spark, root))


def alert_counts_by_state_day(spark: SparkSession, root: str) -> DataFrame:
    """Stations at each alert level per home state and day."""
    return reports.alert_counts_by_state_day(T.station_catalog(spark, root), T.daily_fetches(spark, root))


def imputation_summary(spark: SparkSession, root: str) -> DataFrame:
    """Missing, filled and unfillable daily means per home state."""
    return reports.imputation_summary(T.station_catalog(spark, root), T.daily_fetches(spark, root))


def station_monthly_summary(spark: SparkSession, root: str) -> DataFrame:
    """Monthly heat summary per station."""
    return reports.station_monthly_summary(T.daily_fetches(spark, root))


def hottest_station_days_top_k(spark: SparkSession, root: str, k: int = 10, mode: str = H.COMPAT) -> DataFrame:
    """The ``k`` hottest station-days of each home state."""
    return reports.hottest_station_days_top_k(T.station_catalog(spark, root), T.daily_fetches(spark, root), k, mode)


# ---------------------------------------------------------------- stream records


def _enriched(spark: SparkSession, root: str, mode: str = H.COMPAT) -> DataFrame:
    return consumer.enrich_records(T.stream_records(spark, root), mode)


def decode_envelopes(spark: SparkSession, root: str) -> DataFrame:
    """Every stream record decoded into its station and raw fields, or an error code."""
    return E.decode_envelopes(T.stream_records(spark, root)).select(
        "shard_id", "sequence_number", "station_code", "error", *TEXT_COLUMNS, "extra_keys"
    )


def fill_missing_markers(spark: SparkSession, root: str) -> DataFrame:
    """Good decoded records with null fields replaced by N/A."""
    return E.fill_missing_markers(E.decode_envelopes(T.stream_records(spark, root))).select(
        "shard_id", "sequence_number", "station_code", *TEXT_COLUMNS, "null_fields"
    )


def encode_envelopes(spark: SparkSession, root: str) -> DataFrame:
    """The station-keyed record the producer publishes for every reading."""
    readings = ingest.first_reading_per_station(T.daily_fetches(spark, root), with_types=True)
    return E.encode_envelopes(readings).select("station_code", "obs_day", "data")


def enrich_records(spark: SparkSession, root: str, mode: str = H.COMPAT) -> DataFrame:
    """The consumer's per-record work over the whole stream, rejecting bad records."""
    return _enriched(spark, root, mode).select(*consumer.ENRICHED_COLUMNS)


def encode_enriched(spark: SparkSession, root: str) -> DataFrame:
    """Accepted records written back as envelopes with heat index and alert."""
    return (
        _enriched(spark, root)
        .where(F.col("error").isNull())
        .select("shard_id", "sequence_number", "station_code", "enriched")
    )


def route_to_devices(spark: SparkSession, root: str) -> DataFrame:
    """The telemetry device of every accepted record's station, or unknown_station."""
    enriched = _enriched(spark, root).where(F.col("error").isNull())
    routed = consumer.route_to_devices(enriched, T.device_registry(spark, root))
    return routed.select("shard_id", "sequence_number", "station_code", "device_ref", "error")


def build_telemetry_requests(spark: SparkSession, root: str) -> DataFrame:
    """One telemetry request per routed record: request id, device and JSON body."""
    routed = consumer.route_to_devices(_enriched(spark, root), T.device_registry(spark, root))
    return consumer.build_telemetry_requests(routed).select(
        "request_id", "shard_id", "sequence_number", "station_code", "device_ref", "body"
    )


def _telemetry(spark: SparkSession, root: str) -> DataFrame:
    return consumer.stream_to_telemetry(T.stream_records(spark, root), T.device_registry(spark, root))


def reject_counts_by_error(spark: SparkSession, root: str) -> DataFrame:
    """Rows and distinct records per fate: ok or each rejection reason."""
    return consumer.reject_counts_by_error(_telemetry(spark, root))


def reject_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Write every record that cannot be delivered to a quarantine table, with its text and the reason; read it back."""
    rejected, table = consumer.reject_quarantine(_telemetry(spark, root)), f"{run_dir(spark, 'reject_quarantine')}/rows"
    rejected.write.parquet(table)
    return spark.read.schema(rejected.schema).parquet(table)


def approx_heat_index_quantiles_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of the heat index per home state."""
    return reports.approx_heat_index_quantiles_by_state(T.station_catalog(spark, root), T.daily_fetches(spark, root))


# ---------------------------------------------------------------- sequences, clusters, learning


def heat_wave_spells(spark: SparkSession, root: str, min_days: int = 3, mode: str = H.COMPAT) -> DataFrame:
    """Runs of at least ``min_days`` consecutive days at extreme caution or worse."""
    return sequences.heat_wave_spells(T.daily_fetches(spark, root), min_days, mode)


def alert_transitions(spark: SparkSession, root: str) -> DataFrame:
    """Each change of a station's alert between consecutive reported days."""
    return sequences.alert_transitions(T.daily_fetches(spark, root))


def next_day_alert_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Learned next-day heat index and alert for every station-day reading."""
    return learned.next_day_alert_forecast(T.daily_fetches(spark, root))


def reading_anomaly_flags(spark: SparkSession, root: str) -> DataFrame:
    """Learned flags for implausible station-day readings."""
    return learned.reading_anomaly_flags(T.daily_fetches(spark, root))


# ---------------------------------------------------------------- writing jobs


def land_daily_readings(spark: SparkSession, root: str) -> DataFrame:
    """Land every reading as a typed table partitioned by day, and read it back."""
    target = f"{run_dir(spark, 'land_daily_readings')}/readings"
    return landing.land_daily_readings(T.daily_fetches(spark, root), target)


def daily_ingest(
    spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, state: str = DEFAULT_STATE, key_by_station: bool = False
) -> DataFrame:
    """The producer run for the day before ``as_of``: publish one record per catalog entry."""
    base = run_dir(spark, "daily_ingest")
    return landing.daily_ingest(
        T.station_catalog(spark, root),
        T.daily_fetches(spark, root),
        as_of,
        f"{base}/log",
        f"{base}/unread_entries",
        state,
        key_by_station,
    )


def record_publish(spark: SparkSession, root: str, key_by_station: bool = False) -> DataFrame:
    """Append one station-keyed record per reading to a record log."""
    log = f"{run_dir(spark, 'record_publish')}/log"
    readings = ingest.first_reading_per_station(T.daily_fetches(spark, root), with_types=True)
    return landing.record_publish(readings, log, key_by_station)


def telemetry_deliver(spark: SparkSession, root: str) -> DataFrame:
    """Deliver every telemetry request once (to a file outbox here) and list the outcomes."""
    base = run_dir(spark, "telemetry_deliver")
    routed = consumer.route_to_devices(_enriched(spark, root), T.device_registry(spark, root))
    requests = consumer.build_telemetry_requests(routed)
    return landing.telemetry_deliver(requests, telemetry.FileOutbox(f"{base}/outbox"), f"{base}/outcomes")


# ---------------------------------------------------------------- further reports


def alert_escalations(spark: SparkSession, root: str, min_levels: int = 2) -> DataFrame:
    """Station-days whose alert rose by ``min_levels`` or more since the previous reported day."""
    return sequences.alert_escalations(T.daily_fetches(spark, root), min_levels)


def delivery_summary_by_device(spark: SparkSession, root: str) -> DataFrame:
    """Per device: telemetry requests delivered and failed in one delivery run."""
    return landing.delivery_summary_by_device(telemetry_deliver(spark, root))


def station_heat_exposure(spark: SparkSession, root: str) -> DataFrame:
    """Degree-hours of heat index above each alert threshold, per station and month."""
    return exposure.station_heat_exposure(T.hourly_observations(spark, root))


def alert_current_conditions(spark: SparkSession, root: str) -> DataFrame:
    """How hot each record's station was when its alert arrived, from the latest hourly observation."""
    enriched = consumer.enrich_records(T.stream_records(spark, root))
    return exposure.alert_current_conditions(enriched, T.hourly_observations(spark, root))


def gap_filled_heat_alerts(spark: SparkSession, root: str, min_hours: int = 18) -> DataFrame:
    """Index and alert of every station-day, from hourly means where the daily summary gives none."""
    return exposure.gap_filled_heat_alerts(T.daily_fetches(spark, root), T.hourly_observations(spark, root), min_hours)


def state_alert_lead_time(spark: SparkSession, root: str) -> DataFrame:
    """Per state and heat wave, how many days ahead forecasts raised danger."""
    return exposure.state_alert_lead_time(
        T.station_catalog(spark, root), T.daily_fetches(spark, root), T.daily_forecasts(spark, root)
    )


def forecast_danger_skill(spark: SparkSession, root: str) -> DataFrame:
    """Hits, misses and false alarms of danger forecasts, by days ahead."""
    return exposure.forecast_danger_skill(T.daily_fetches(spark, root), T.daily_forecasts(spark, root))


def daily_heat_map(spark: SparkSession, root: str, cell_deg: float = 0.5, radius_km: float = 100.0) -> DataFrame:
    """The heat index of every day on a regular grid."""
    return heat_map.daily_heat_map(T.station_catalog(spark, root), T.daily_fetches(spark, root), cell_deg, radius_km)


def live_daily_fetch(
    spark: SparkSession, root: str, state: str = DEFAULT_STATE, first_day=None, last_day=None
) -> DataFrame:
    """Station lists and daily summaries of one state, asked of the service as its landed answers show it.

    Without ``first_day`` or ``last_day``, the span of the landed requests is asked for.
    """
    fetches = T.daily_fetches(spark, root)
    span = fetches.agg(F.min("request_day").alias("first"), F.max("request_day").alias("last")).first()
    service = weather_service.RecordedService(T.station_catalog(spark, root), fetches)
    return weather_service.fetch_daily_summaries(service, state, first_day or span["first"], last_day or span["last"])


def telemetry_delivery_retries(spark: SparkSession, root: str, max_sends: int = 3) -> DataFrame:
    """Deliver all telemetry requests, sending again where that can help, to an endpoint replayed from its record."""
    send = redelivery.recorded_answers(T.telemetry_outcomes(spark, root))
    folder = run_dir(spark, "telemetry_delivery_retries")
    return redelivery.deliver_with_retries(build_telemetry_requests(spark, root), send, folder, max_sends)


def alert_delivery_trace(spark: SparkSession, root: str) -> DataFrame:
    """How far each station-day's alert got on its way to the device, and whether the device shows the latest one."""
    return delivery.alert_delivery_trace(
        T.daily_fetches(spark, root), _enriched(spark, root), T.device_registry(spark, root), T.telemetry_outcomes(spark, root)
    )
