"""How far each alert got on its way from the weather service to the station's device."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termica.operators.sequence import record_order
from termica.operators.sizing import broadcast_if_small
from termica.plans import reports
from termica.plans import stream_reports as SR

DAY = ["station_code", "obs_day"]
RECORD = ["shard_id", "sequence_number"]


def with_delivery(records: DataFrame, registry: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Add ``has_device``, and ``delivered``: the station has a device, and a send of the record was accepted."""
    accepted = outcomes.where("http_status BETWEEN 200 AND 299").select(*RECORD, F.lit(True).alias("_accepted"))
    devices = registry.select("station_code", F.lit(True).alias("has_device")).distinct()
    found = records.join(broadcast_if_small(devices, bound_by=registry), "station_code", "left")
    found = found.join(accepted.distinct(), RECORD, "left")
    delivered = F.expr("has_device IS NOT NULL AND _accepted IS NOT NULL").alias("delivered")
    return found.select(*records.columns, F.expr("has_device IS NOT NULL").alias("has_device"), delivered)


def alert_delivery_trace(fetches: DataFrame, enriched: DataFrame, registry: DataFrame, outcomes: DataFrame) -> DataFrame:
    """One row for each station-day that was asked for or has a record: the stage it reached, its alert and the one shown.

    ``stage`` is ``no_reading``, ``not_published``, ``no_device``, ``not_delivered``, ``outdated``
    (a later record exists than the one delivered last) or ``delivered``.
    """
    records = SR.accepted_with_day(enriched).select(*DAY, *RECORD, "published_at", "alert").dropDuplicates(RECORD)
    traced = with_delivery(records, registry, outcomes).withColumn("_order", record_order())
    sent = traced.groupBy(*DAY).agg(
        F.max_by(F.struct("alert", "has_device", "delivered"), "_order").alias("latest"),
        F.max(F.when(F.col("delivered"), F.struct("_order", "alert"))).alias("shown"),
    )
    asked = fetches.select("station_code", F.col("request_day").alias("obs_day")).distinct()
    readings = reports.heat_readings(fetches).select(*DAY, F.struct("alert").alias("reading"))
    days = asked.join(sent, DAY, "full").join(readings, DAY, "left")
    stage = F.expr(
        "CASE WHEN latest IS NULL AND reading IS NULL THEN 'no_reading' WHEN latest IS NULL THEN 'not_published'"
        " WHEN NOT latest.has_device THEN 'no_device' WHEN shown IS NULL THEN 'not_delivered'"
        " WHEN NOT latest.delivered THEN 'outdated' ELSE 'delivered' END"
    )
    alert = F.when(F.col("latest").isNull(), F.col("reading.alert")).otherwise(F.col("latest.alert"))
    return days.select(*DAY, stage.alias("stage"), alert.alias("alert"), F.col("shown.alert").alias("shown_alert"))
