"""Named streaming jobs over a folder of landed tables.

Each job streams the landed record table as it lies, a bounded number of bytes
to a micro-batch, until every file is processed, and returns what its sink
holds. Runs live under the session's ``spark.checkpoint.dir``. Each run takes a
new folder, apart from ``stream_resume``, which goes on where the application
stopped.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession

from termica.functions import heat as H
from termica.operators.sequence import record_order
from termica.plans import consumer
from termica.session import app_dir, run_dir
from termica.sources import files, positions
from termica.sources import record_log as RL
from termica.sources import tables as T
from termica.sources import telemetry_sink
from termica.streaming import history, silence
from termica.streaming import pipelines as P
from termica.streaming.change_log import ChangeLog

#: Bytes of the record table in one micro-batch, but one file at least. A task's share of a batch is bounded by this.
BYTES_PER_BATCH = 256 << 20
#: Files in one micro-batch instead, if set.
FILES_PER_BATCH: int | None = None
ENRICHED_SCHEMA = (
    "shard_id string, sequence_number string, station_code string, error string, heat_index_c double, alert string"
)
FINITE = {"availableNow": True}
DEFAULT_START_AT = "2024-02-15 00:00:00"


class _Run:
    """The record table as a stream, and the folders of one run: checkpoints and sinks."""

    def __init__(self, spark: SparkSession, job: str, root: str, base: str | None = None):
        self.spark = spark
        self.base = base or run_dir(spark, job)
        self.log = RL.landed_log(root)

    def path(self, name: str) -> str:
        return f"{self.base}/{name}"

    def stream(self, most_files: int | None = None) -> DataFrame:
        return RL.record_stream(self.spark, self.log, most_files or FILES_PER_BATCH, max_bytes_per_trigger=BYTES_PER_BATCH)


def _finish(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _read(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    log = P.read_log(spark, folder)
    if log is None:
        return spark.createDataFrame([], schema)
    return log.drop("batch_id")


def stream_enrich(spark: SparkSession, root: str, mode: str = H.COMPAT) -> DataFrame:
    """Enrich the record stream in micro-batches into an append-only sink."""
    run = _Run(spark, "stream_enrich", root)
    out = P.enriched_stream(run.stream(), mode).select(*consumer.ENRICHED_COLUMNS)
    _finish(P.start_file_sink(out, run.path("sink"), run.path("checkpoint"), FINITE))
    return spark.read.parquet(run.path("sink"))


def stream_resume(spark: SparkSession, root: str, mode: str = H.COMPAT, first_records: int = 50) -> DataFrame:
    """Stop the enrichment stream once a batch is done, restart it from its checkpoint, finish.

    The stream's position counts the records read of each file. Until it is stopped, a batch takes
    ``first_records`` of each, so the restart has work left. (A table on a file system that only Spark
    can open is streamed by whole files, one a batch until the stop.) The position is kept under the
    application's name: an application that is started again on the same table reads only what has
    arrived since. The sink is kept as well, so a table that is rewritten needs another path or name.
    """
    run = _Run(spark, "stream_resume", root, app_dir(spark, "stream_resume_by_record", root, mode))
    cols = ["shard_id", "sequence_number", "station_code", "error", "heat_index_c", "alert"]
    sink, ck = run.path("sink"), run.path("checkpoint")
    shards = positions.ParquetShards(T.table_path(root, T.STREAM_RECORDS))

    def query(trigger, most=None):
        if files.can_open(shards.path):
            stream = positions.record_stream(spark, shards, run.path("position"), most)
        else:
            stream = run.stream(1 if most else None)
        return P.start_file_sink(P.enriched_stream(stream, mode).select(*cols), sink, ck, trigger)

    first = query({"processingTime": "0 seconds"}, first_records)
    deadline = time.time() + 120
    while time.time() < deadline and first.lastProgress is None:
        if first.exception() is not None:
            raise first.exception()
        time.sleep(0.2)
    first.stop()
    # A run of this source takes one batch. The first finishes what the stop interrupted, if anything; the second takes the rest.
    for _ in range(2):
        _finish(query(FINITE))
    return spark.read.schema(ENRICHED_SCHEMA).parquet(sink)


def stream_fanout(spark: SparkSession, root: str, mode: str = H.COMPAT) -> DataFrame:
    """Enrich each batch once and feed the preview, the telemetry sink and the quarantine."""
    run = _Run(spark, "stream_fanout", root)
    rows = P.telemetry_stream(run.stream(), T.device_registry(spark, root), mode)
    handler = P.fanout_handler(run.path("preview"), run.path("telemetry"), run.path("quarantine"))
    _finish(P.start_batches(rows, handler, run.path("checkpoint"), FINITE))
    out = _read(spark, run.path("telemetry"), "request_id string, shard_id string, sequence_number string, station_code string, device_ref string, body string, published_at timestamp")
    return out.select("shard_id", "sequence_number", "station_code", "device_ref", "body")


def preview_batches(spark: SparkSession, root: str, mode: str = H.COMPAT) -> DataFrame:
    """The first ten raw and ten enriched records of every micro-batch."""
    run = _Run(spark, "preview_batches", root)
    rows = P.telemetry_stream(run.stream(), T.device_registry(spark, root), mode)
    handler = P.fanout_handler(run.path("preview"), run.path("telemetry"), run.path("quarantine"))
    _finish(P.start_batches(rows, handler, run.path("checkpoint"), FINITE))
    log = P.read_log(spark, run.path("preview"))
    if log is None:
        return spark.createDataFrame([], "batch_id int, kind string, shard_id string, sequence_number string, text string")
    return log.select("batch_id", "kind", "shard_id", "sequence_number", "text")


def stream_to_telemetry(spark: SparkSession, root: str, mode: str = H.COMPAT) -> DataFrame:
    """The whole consumer as a stream: enrich, route, deliver, and keep each row's fate."""
    run = _Run(spark, "stream_to_telemetry", root)
    rows = P.telemetry_stream(run.stream(), T.device_registry(spark, root), mode)
    sink = run.path("telemetry")
    _finish(telemetry_sink.start_telemetry(rows, telemetry_sink.KeepOnly(), sink, run.path("checkpoint"), FINITE))
    out = telemetry_sink.outcomes(spark, sink)
    return out.select("shard_id", "sequence_number", "station_code", "error", "device_ref", "body")


def stream_quarantine(spark: SparkSession, root: str, mode: str = H.COMPAT) -> DataFrame:
    """Undeliverable records, with their text and reason, appended as the stream is read."""
    run = _Run(spark, "stream_quarantine", root)
    rows = P.telemetry_stream(run.stream(), T.device_registry(spark, root), mode)
    _finish(P.start_file_sink(consumer.reject_quarantine(rows), run.path("quarantine"), run.path("checkpoint"), FINITE))
    return spark.read.parquet(run.path("quarantine"))


def stream_hourly_record_counts(spark: SparkSession, root: str, mode: str = H.COMPAT) -> DataFrame:
    """Accepted and rejected rows per hour of arrival, updated as rows arrive."""
    run = _Run(spark, "stream_hourly_record_counts", root)
    counts = P.hourly_counts_stream(run.stream(), T.device_registry(spark, root), mode)
    _finish(P.start_batches(counts, P.hourly_count_handler(run.path("counts")), run.path("checkpoint"), FINITE, "update"))
    out = P.read_hourly_counts(spark, run.path("counts"))
    if out is None:
        return spark.createDataFrame([], "window_start timestamp, window_end timestamp, accepted bigint, rejected bigint")
    return out.select("window_start", "window_end", "accepted", "rejected")


def stream_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Each record once: copies read a second time are dropped as the stream is read."""
    run = _Run(spark, "stream_dedup", root)
    deduped = run.stream().dropDuplicates(["shard_id", "sequence_number"])
    _finish(P.start_file_sink(deduped, run.path("sink"), run.path("checkpoint"), FINITE))
    return spark.read.parquet(run.path("sink")).select(
        "shard_id", "sequence_number", "partition_key", "data", "published_at"
    )


def stream_latest_alert_per_station(spark: SparkSession, root: str, mode: str = H.COMPAT) -> DataFrame:
    """A table of each station's most recently published index and alert."""
    run = _Run(spark, "stream_latest_alert_per_station", root)
    keys = ["station_code"]
    table = ChangeLog(run.path("table"), lambda rows: P.resolve_latest(rows, keys, record_order()))
    handler = lambda batch, batch_id: table.write(P.accepted_latest(batch, keys), batch_id)
    _finish(P.start_batches(P.accepted_stream(run.stream(), mode), handler, run.path("checkpoint"), FINITE))
    out = table.read(spark)
    if out is None:
        return spark.createDataFrame([], "station_code string, obs_day date, heat_index_c double, alert string, published_at timestamp")
    return out.select("station_code", "obs_day", "heat_index_c", "alert", "published_at")


def station_day_upsert(spark: SparkSession, root: str, mode: str = H.COMPAT) -> DataFrame:
    """A table of one current enriched row per station-day, merged batch by batch."""
    run = _Run(spark, "station_day_upsert", root)
    keys = ["station_code", "obs_day"]
    table = ChangeLog(run.path("table"), lambda rows: P.resolve_latest(rows, keys, record_order()))
    handler = lambda batch, batch_id: table.write(P.accepted_latest(batch, keys), batch_id)
    _finish(P.start_batches(P.accepted_stream(run.stream(), mode), handler, run.path("checkpoint"), FINITE))
    out = table.read(spark)
    cols = ["station_code", "obs_day", "shard_id", "sequence_number", "published_at", "temp_mean_c", "humidity_pct", "heat_index_c", "alert"]
    if out is None:
        return spark.createDataFrame([], ", ".join(f"{c} string" for c in cols))
    return out.select(*cols)


def stream_daily_alert_counts(spark: SparkSession, root: str, mode: str = H.COMPAT) -> DataFrame:
    """Stations per measurement day and alert, moved between alerts as station-days are revised."""
    run = _Run(spark, "stream_daily_alert_counts", root)
    handler = P.daily_count_handler(run.path("latest"), run.path("deltas"))
    _finish(P.start_batches(P.accepted_stream(run.stream(), mode), handler, run.path("checkpoint"), FINITE))
    out = P.read_daily_counts(spark, run.path("deltas"))
    if out is None:
        return spark.createDataFrame([], "obs_day date, alert string, stations bigint")
    return out


def stream_state_alert_feed(spark: SparkSession, root: str, state: str = "PE", mode: str = H.COMPAT) -> DataFrame:
    """A live feed of danger-level records of one state's listed stations."""
    run = _Run(spark, "stream_state_alert_feed", root)
    feed = P.state_feed_stream(run.stream(), T.station_catalog(spark, root), state, mode)
    _finish(P.start_file_sink(feed, run.path("feed"), run.path("checkpoint"), FINITE))
    return spark.read.parquet(run.path("feed"))


def stream_alert_change_events(spark: SparkSession, root: str, mode: str = H.COMPAT) -> DataFrame:
    """An event whenever a station's alert differs from its previous record's, in arrival order."""
    run = _Run(spark, "stream_alert_change_events", root)
    handler = P.change_event_handler(run.path("history"), run.path("events"))
    accepted = P.value_stream(run.stream(), mode).where("error IS NULL")
    _finish(P.start_batches(accepted, handler, run.path("checkpoint"), FINITE))
    out = P.read_change_events(spark, run.path("events"))
    if out is None:
        return spark.createDataFrame([], "station_code string, shard_id string, sequence_number string, published_at timestamp, prev_alert string, alert string")
    return out


def record_stream_source(spark: SparkSession, root: str, start_at: str = DEFAULT_START_AT) -> DataFrame:
    """Read the record stream from the instant the job first started (``start_at``)."""
    run = _Run(spark, "record_stream_source", root)
    ck = run.path("checkpoint")
    stream = RL.record_stream_source(spark, run.log, ck, start_at, FILES_PER_BATCH, BYTES_PER_BATCH)
    _finish(P.start_file_sink(stream, run.path("sink"), ck, FINITE))
    return spark.read.parquet(run.path("sink")).select(*T.RECORD_COLUMNS)


def stream_silent_stations(spark: SparkSession, root: str, max_hours: float = 60) -> DataFrame:
    """Stations that sent nothing for more than ``max_hours``: from when until when, open silences included."""
    run = _Run(spark, "stream_silent_stations", root)
    handler = silence.span_handler(run.path("spans"), max_hours)
    _finish(P.start_batches(P.value_stream(run.stream()), handler, run.path("checkpoint"), FINITE))
    return silence.silences(_read(spark, run.path("spans"), silence.SPAN_SCHEMA), max_hours)


def station_day_history(spark: SparkSession, root: str) -> DataFrame:
    """Every value that a station-day has had on the stream, and from when until when it was the latest."""
    run = _Run(spark, "station_day_history", root)
    log = ChangeLog(run.path("records"), history.distinct_records)
    handler = lambda batch, batch_id: log.write(batch.select(*history.RECORD_COLUMNS), batch_id)
    _finish(P.start_batches(P.accepted_stream(run.stream()), handler, run.path("checkpoint"), FINITE))
    records = log.rows(spark)
    return spark.createDataFrame([], history.SCHEMA) if records is None else history.versions(records)
