"""Readers for the service's landed tables.

Each table is one Parquet dataset ``<root>/<name>.parquet``. Readers only
declare the scan; column pruning and filter pushdown are left to Catalyst,
so a job that needs two columns reads two columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

STATION_CATALOG = "station_catalog"
DEVICE_REGISTRY = "device_registry"
DAILY_FETCHES = "daily_fetches"
STREAM_RECORDS = "stream_records"
HOURLY_OBSERVATIONS = "hourly_observations"
DAILY_FORECASTS = "daily_forecasts"
TELEMETRY_OUTCOMES = "telemetry_outcomes"

CATALOG_COLUMNS = (
    "station_code",
    "station_type",
    "state",
    "station_name",
    "latitude",
    "longitude",
    "altitude_m",
    "operating_since",
)
FETCH_COLUMNS = (
    "fetch_id",
    "run_id",
    "station_code",
    "request_day",
    "fetched_at",
    "http_status",
    "error",
    "body",
)
RECORD_COLUMNS = ("sequence_number", "shard_id", "partition_key", "data", "published_at")

RECORD_SCHEMA = (
    "sequence_number STRING, shard_id STRING, partition_key STRING, data STRING, published_at TIMESTAMP"
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan over the cluster's cores when it has fewer splits than cores.

    Record text is parsed row by row, so a table stored as one large row
    group would otherwise be parsed by a single task. A scan with enough
    splits, as any large table has, is returned unchanged and not shuffled.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def station_catalog(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, STATION_CATALOG).select(*CATALOG_COLUMNS)


def device_registry(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, DEVICE_REGISTRY).select("station_code", "device_ref", "registered_at")


def daily_fetches(spark: SparkSession, root: str) -> DataFrame:
    return spread(read_table(spark, root, DAILY_FETCHES).select(*FETCH_COLUMNS))


def stream_records(spark: SparkSession, root: str) -> DataFrame:
    return spread(read_table(spark, root, STREAM_RECORDS).select(*RECORD_COLUMNS))


def hourly_observations(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, HOURLY_OBSERVATIONS)


def daily_forecasts(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, DAILY_FORECASTS)


def telemetry_outcomes(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, TELEMETRY_OUTCOMES)
