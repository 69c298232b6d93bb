"""Jobs that write: the typed readings table, the producer run and telemetry delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termica.functions import heat as H
from termica.operators import envelopes as E
from termica.operators import ingest
from termica.operators.measures import with_heat
from termica.operators.sizing import broadcast_if_small
from termica.sources import record_log as RL
from termica.sources import telemetry

LANDED_COLUMNS = (
    "station_code",
    "obs_day",
    "fetch_id",
    "station_name",
    "temp_mean_c",
    "temp_min_c",
    "temp_max_c",
    "humidity_pct",
    "imputed",
    "heat_index_c",
    "alert",
    "bad_fields",
)

# Partition key the producer used for every record: one constant, hence one shard.
CONSTANT_PARTITION_KEY = "1"


def land_daily_readings(fetches: DataFrame, target: str, mode: str = H.COMPAT) -> DataFrame:
    """Write every station-day reading, typed and with its index, partitioned by ``obs_day``.

    The write replaces only the day partitions present in ``fetches``
    (dynamic partition overwrite), so re-running a day rewrites that day and
    leaves the rest of the table alone.
    """
    readings = with_heat(ingest.first_reading_per_station(fetches), mode).select(*LANDED_COLUMNS)
    (
        readings.repartition("obs_day")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("obs_day")
        .parquet(target)
    )
    return readings.sparkSession.read.schema(readings.schema).parquet(target).select(*LANDED_COLUMNS)


def partition_key(key_by_station: bool):
    return F.col("station_code") if key_by_station else F.lit(CONSTANT_PARTITION_KEY)


def envelope_records(readings: DataFrame, key_by_station: bool = False, shards: int = 4) -> DataFrame:
    """Station-keyed records for readings, with partition key, shard and sequence number.

    The shard follows from the partition key, as a stream does; the sequence
    number is a stable decimal derived from the station's list entry, the day and
    the record's text: a re-run of the same readings writes the same records, while
    a station in both lists and a revised reading get positions of their own.
    """
    records = E.encode_envelopes(readings).withColumn("partition_key", partition_key(key_by_station))
    shard = F.pmod(F.xxhash64("partition_key"), F.lit(shards))
    entry = [c for c in ("station_code", "station_type") if c in records.columns]
    seq = F.abs(F.xxhash64(*entry, F.col("obs_day").cast("string"), "data")).cast("decimal(20,0)").cast("string")
    return records.withColumns(
        {"shard_id": F.format_string("shardId-%012d", shard), "sequence_number": seq}
    )


def record_publish(readings: DataFrame, log_dir: str, key_by_station: bool = False) -> DataFrame:
    """Append one record per reading to the record log; nothing is written if it is not ready."""
    records = envelope_records(readings, key_by_station).withColumn("published_at", F.current_timestamp())
    RL.publish_records(records.select(*RL.RECORD_COLUMNS, "station_code", "obs_day"), log_dir)
    logged = readings.sparkSession.read.parquet(log_dir)
    return logged.select("station_code", "obs_day", "partition_key", "data", "published_at")


def daily_ingest(
    catalog: DataFrame,
    fetches: DataFrame,
    as_of,
    log_dir: str,
    side_dir: str,
    state: str = "PE",
    key_by_station: bool = False,
    tz: str = ingest.SAO_PAULO,
) -> DataFrame:
    """The producer run: one record per catalog entry of ``state`` with a reading for yesterday.

    Entries without a reading go to the side table with their reason:
    ``fetch_failed`` (no request answered 200), ``no_reading`` (answers, none
    usable) or ``not_fetched`` (no request for the day). Returns the records
    as the log holds them after the append.
    """
    entries = ingest.filter_stations_by_state(catalog, state).select("station_code", "station_type")
    day = ingest.previous_day(as_of, tz)
    small_entries = broadcast_if_small(entries)
    day_fetches = ingest.select_previous_day(fetches, as_of, tz).join(small_entries, "station_code", "left_semi")
    readings = ingest.first_reading_per_station(day_fetches, with_types=True)
    matched = readings.join(small_entries, "station_code", "inner")
    records = envelope_records(matched, key_by_station).withColumn("published_at", F.current_timestamp())
    RL.publish_records(records.select(*RL.RECORD_COLUMNS, "station_code", "obs_day"), log_dir)

    tried = day_fetches.groupBy("station_code").agg(
        F.count_if(F.col("http_status") == F.lit(200)).alias("answered"), F.count(F.lit(1)).alias("attempts")
    )
    missing = entries.join(readings.select("station_code"), "station_code", "left_anti").join(tried, "station_code", "left")
    reason = (
        F.when(F.col("attempts").isNull(), F.lit(ingest.NOT_FETCHED))
        .when(F.col("answered") > F.lit(0), F.lit(ingest.NO_READING))
        .otherwise(F.lit(ingest.FETCH_FAILED))
    )
    missing.select("station_code", "station_type", day.alias("obs_day"), reason.alias("reason")).write.mode(
        "append"
    ).parquet(side_dir)

    logged = catalog.sparkSession.read.parquet(log_dir)
    return logged.select("station_code", "partition_key", "data")


def telemetry_deliver(requests: DataFrame, transport: telemetry.Transport, outcomes_dir: str) -> DataFrame:
    """Send every request once through ``transport`` and keep one outcome row per request."""
    telemetry.deliver(requests, transport).write.mode("append").parquet(outcomes_dir)
    return requests.sparkSession.read.parquet(outcomes_dir)


def delivery_summary_by_device(outcomes: DataFrame) -> DataFrame:
    """Per device: requests delivered and failed, attempts, and the span of sends."""
    return outcomes.groupBy("device_ref").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("status") == F.lit(telemetry.DELIVERED)).alias("delivered"),
        F.count_if(F.col("status") == F.lit(telemetry.DELIVERY_FAILED)).alias("failed"),
        F.sum("attempts").cast("bigint").alias("attempts"),
        F.count_distinct("station_code").alias("stations"),
        F.min("sent_at").alias("first_sent_at"),
        F.max("sent_at").alias("last_sent_at"),
    )
