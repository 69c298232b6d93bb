"""The consumer's work on stream records, as table jobs shared by batch and streaming.

``enrich_records`` decodes each record, reads its measures, fills the mean,
computes the heat index and alert, and re-encodes the enriched envelope.
``route_to_devices`` finds each record's telemetry device and
``build_telemetry_requests`` addresses the one-element body a device
receives. All of it is narrow (no shuffle) apart from the device lookup,
whose registry side is broadcast after a size check, so the same functions
run unchanged on a streaming DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termica.functions import heat as H
from termica.operators import envelopes as E
from termica.operators.fence import fence
from termica.operators.measures import classify_heat_alerts, compute_heat_index, measured
from termica.operators.sizing import broadcast_if_small

ENRICHED_COLUMNS = (
    "shard_id",
    "sequence_number",
    "station_code",
    "error",
    "temp_mean_c",
    "humidity_pct",
    "imputed",
    "heat_index_c",
    "alert",
    "enriched",
)
VALUE_COLUMNS = (
    "shard_id",
    "sequence_number",
    "published_at",
    "station_code",
    "error",
    "obs_date_text",
    "temp_mean_c",
    "humidity_pct",
    "heat_index_c",
    "alert",
)


def _bad_number() -> F.Column:
    """The formula would read a junk value, which the service cannot compute with.

    Junk fields are those listed in ``bad_fields`` by the coercion step.
    """
    return F.expr(
        "(array_contains(bad_fields, 'TEMP_MED') AND humidity IS NOT NULL)"
        " OR (array_contains(bad_fields, 'UMID_MED') AND (temp_mean IS NOT NULL OR imputed))"
        " OR (temp_mean IS NULL AND temp_min IS NOT NULL AND temp_max IS NOT NULL"
        " AND (array_contains(bad_fields, 'TEMP_MIN') OR array_contains(bad_fields, 'TEMP_MAX')))"
    )


def _with_heat(decoded: DataFrame, mode: str, outside: list[str]) -> DataFrame:
    """Decoded records with their measures, final error, heat index and alert."""
    df = measured(decoded, outside)
    df = df.withColumn(
        "error", F.coalesce(F.col("error"), F.when(_bad_number(), F.lit(E.BAD_NUMBER)))
    )
    df = fence(compute_heat_index(df, mode), outside)
    return fence(classify_heat_alerts(df, mode), outside)


def record_values(records: DataFrame, mode: str = H.COMPAT) -> DataFrame:
    """:data:`VALUE_COLUMNS` of every record, as :func:`enrich_records` gives them.

    The enriched envelope isn't written, which takes about as long as all the rest.
    """
    keys = ["shard_id", "sequence_number", "published_at"]
    decoded = E.decode_envelopes(records).select(
        *keys, "station_code", "error", "temp_mean", "temp_min", "temp_max", "humidity", "obs_date_text"
    )
    values = [f"CASE WHEN error IS NULL THEN {c} END AS {c}" for c in ("temp_mean_c", "humidity_pct", "heat_index_c", "alert")]
    return _with_heat(decoded, mode, keys).selectExpr(*keys, "station_code", "error", "obs_date_text", *values)


def enrich_records(records: DataFrame, mode: str = H.COMPAT) -> DataFrame:
    """Every record with its error or its enriched values and envelope.

    Keeps the input columns (``data``, ``published_at`` ...) beside the
    enriched ones so later steps can route, quarantine or order the rows.
    """
    df = _with_heat(E.decode_envelopes(records), mode, records.columns)
    df = df.withColumn("_fields_out", F.expr(f"CASE WHEN error IS NULL THEN {E.enriched_fields_sql()} END"))
    return df.selectExpr(
        "* EXCEPT (temp_mean_c, humidity_pct, imputed, heat_index_c, alert, _fields_out)",
        *[f"CASE WHEN error IS NULL THEN {c} END AS {c}" for c in ("temp_mean_c", "humidity_pct", "imputed", "heat_index_c", "alert")],
        "CASE WHEN error IS NULL THEN to_json(map(station_code, _fields_out)) END AS enriched",
        "CASE WHEN error IS NULL THEN to_json(array(_fields_out)) END AS body",
    )


def route_to_devices(enriched: DataFrame, registry: DataFrame) -> DataFrame:
    """Add ``device_ref`` for good records; a station without a device gets ``unknown_station``.

    Rows that already carry an error keep it and get no device.
    """
    devices = broadcast_if_small(registry.select("station_code", F.col("device_ref").alias("_device")))
    joined = enriched.join(devices, "station_code", "left")
    ok = F.col("error").isNull()
    return joined.withColumns(
        {
            "error": F.when(ok & F.col("_device").isNull(), F.lit(E.UNKNOWN_STATION)).otherwise(F.col("error")),
            "device_ref": F.when(ok, F.col("_device")),
        }
    ).drop("_device")


def telemetry_rows(routed: DataFrame) -> DataFrame:
    """One row per record: error or the device and body to send."""
    ok = F.col("error").isNull()
    return routed.withColumns(
        {
            "device_ref": F.when(ok, F.col("device_ref")),
            "body": F.when(ok, F.col("body")),
            "request_id": F.when(ok, F.concat_ws("/", "shard_id", "sequence_number")),
        }
    )


def build_telemetry_requests(routed: DataFrame) -> DataFrame:
    """Requests for routed records: request_id, device_ref and the JSON body."""
    return telemetry_rows(routed).where(F.col("error").isNull())


def stream_to_telemetry(records: DataFrame, registry: DataFrame, mode: str = H.COMPAT) -> DataFrame:
    """Every record enriched and routed: its error, or the device and body to send."""
    return telemetry_rows(route_to_devices(enrich_records(records, mode), registry))


def reject_quarantine(telemetry: DataFrame) -> DataFrame:
    """Records that cannot be delivered, with their original text and the reason."""
    return telemetry.where(F.col("error").isNotNull()).select(
        "shard_id", "sequence_number", "published_at", "data", "error"
    )


def reject_counts_by_error(telemetry: DataFrame) -> DataFrame:
    """Rows and distinct records per fate; ``ok`` for records ready to deliver."""
    fate = F.coalesce(F.col("error"), F.lit("ok"))
    return telemetry.groupBy(fate.alias("error")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("shard_id", "sequence_number").alias("distinct_records"),
    )
