"""The record log: a file-backed stream of station-keyed records.

The producer appends records to a folder of Parquet files with the columns
``sequence_number, shard_id, partition_key, data, published_at``; the
consumer reads the folder as a Structured Streaming file source, which
remembers in its checkpoint which files it has read. A message broker
can take its place by passing a format and options to
:func:`record_stream`; none is installed here.
"""

from __future__ import annotations

import datetime as _dt
import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termica.sources.tables import RECORD_COLUMNS, RECORD_SCHEMA, STREAM_RECORDS, table_path

START_FILE = "_start_at"


class TargetNotReady(RuntimeError):
    """The record log does not accept writes."""


def _local_path(path: str) -> str | None:
    if path.startswith("file:"):
        return path[len("file:"):]
    if "://" in path:
        return None
    return path


def log_accepts_writes(log_dir: str) -> bool:
    """A file-backed log accepts writes when its folder exists and is writable,
    or can be created. Non-local file systems are checked by the write itself."""
    local = _local_path(log_dir)
    if local is None:
        return True
    probe = local
    while probe and not os.path.exists(probe):
        probe = os.path.dirname(probe.rstrip("/"))
    return bool(probe) and os.access(probe, os.W_OK)


def publish_records(records: DataFrame, log_dir: str, check_ready: bool = True) -> None:
    """Append records to the log; ``published_at`` is the write time when absent.

    Raises :class:`TargetNotReady` before writing anything if the log does
    not accept writes, so a failed publish never half-writes. A failed write
    fails the job.
    """
    if check_ready and not log_accepts_writes(log_dir):
        raise TargetNotReady(f"record log {log_dir} does not accept writes")
    if "published_at" not in records.columns:
        records = records.withColumn("published_at", F.current_timestamp())
    for c in ("sequence_number", "shard_id"):
        if c not in records.columns:
            records = records.withColumn(c, F.lit(None).cast("string"))
    extra = [c for c in records.columns if c not in RECORD_COLUMNS]
    records.select(*RECORD_COLUMNS, *extra).write.mode("append").parquet(log_dir)


def landed_log(root: str) -> str:
    """The landed stream table as a path that a stream can read.

    A file stream takes a folder or a pattern, but no plain file; this pattern
    matches the table alone, whether it is one file or a folder of them.
    """
    path = table_path(root, STREAM_RECORDS)
    return f"{path[:-1]}[{path[-1]}]"


def record_stream(
    spark: SparkSession,
    log_dir: str,
    max_files_per_trigger: int | None = None,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
    max_bytes_per_trigger: int | None = None,
) -> DataFrame:
    """The log as a streaming DataFrame, from its start. Micro-batches are bounded by files or else by bytes."""
    reader = spark.readStream.format(fmt).schema(RECORD_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    elif max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", str(max_bytes_per_trigger))
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load(log_dir) if fmt in ("parquet", "json", "orc", "csv", "text") else reader.load()


def saved_start(spark: SparkSession, checkpoint_dir: str, start_at: _dt.datetime | str) -> str:
    """The start instant saved beside the checkpoint, saving ``start_at`` on first start.

    A file source's ``latestFirst`` only reorders the backlog, so "start at
    the latest position" is kept as a cutoff on ``published_at`` that a
    restart reads back instead of taking a new one. The instant is a one-row
    table under the checkpoint folder, written with Spark so it lives on the
    same shared file system.
    """
    path = f"{checkpoint_dir.rstrip('/')}/{START_FILE}"
    try:
        saved = spark.read.json(path).first()
        if saved is not None:
            return saved["start_at"]
    except AnalysisException:
        pass
    text = start_at.isoformat(sep=" ") if isinstance(start_at, _dt.datetime) else str(start_at)
    spark.createDataFrame([(text,)], "start_at string").coalesce(1).write.mode("errorifexists").json(path)
    return text


def record_stream_source(
    spark: SparkSession,
    log_dir: str,
    checkpoint_dir: str,
    start_at,
    max_files_per_trigger: int | None = None,
    max_bytes_per_trigger: int | None = None,
) -> DataFrame:
    """The log as a stream that starts at ``start_at`` the first time and keeps that start."""
    start = saved_start(spark, checkpoint_dir, start_at)
    stream = record_stream(spark, log_dir, max_files_per_trigger, max_bytes_per_trigger=max_bytes_per_trigger)
    return stream.where(F.col("published_at") >= utc_instant(start))


def utc_instant(text: str):
    """A ``TIMESTAMP`` literal for a UTC instant written without a zone."""
    clean = text.strip().replace("T", " ").rstrip("Z")
    return F.lit(clean + "Z").cast("timestamp")
