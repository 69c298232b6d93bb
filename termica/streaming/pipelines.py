"""Structured Streaming pipelines over the record log.

The per-record work is the batch code of :mod:`termica.plans.consumer`
applied to a streaming DataFrame. Outputs are either

* an append-only file sink (enriched rows, quarantine, feeds), whose commit
  log makes a restart neither lose nor repeat rows, or
* a *change log* written from ``foreachBatch``: each micro-batch writes its
  rows into its own ``batch_id=<n>`` folder, overwriting that folder if the
  batch is retried, and readers resolve the current value of each key from
  the log. Re-running a batch therefore changes nothing, and keyed "tables
  of current values" need no in-place update.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from termica.functions import heat as H
from termica.operators import envelopes as E
from termica.operators import ingest
from termica.operators.sequence import previous_in_order, record_order
from termica.operators.sizing import broadcast_if_small
from termica.plans import consumer
from termica.plans import stream_reports as SR

#: What Spark reports for a folder that doesn't exist, or holds no file yet.
NOTHING_WRITTEN = ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")
DEFAULT_TRIGGER = {"processingTime": "1 second"}
KEY = list(E.RECORD_KEY)
#: Rows that a task shuffles, about, when a micro-batch or the log it is compared with is large.
ROWS_PER_PARTITION = 100_000


# ---------------------------------------------------------------- sinks


@contextmanager
def state_partitions(spark: SparkSession, n: int | None):
    """Start stateful queries inside this block to give them ``n`` state partitions.

    A streaming query copies the session's settings when it starts and keeps
    its number of state partitions in its checkpoint for good, so the
    setting only needs to hold while ``start()`` runs; it is restored after.
    """
    if not n:
        yield
        return
    key = "spark.sql.shuffle.partitions"
    old = spark.conf.get(key)
    spark.conf.set(key, str(n))
    try:
        yield
    finally:
        spark.conf.set(key, old)


def _default_partitions(df: DataFrame) -> int:
    return df.sparkSession.sparkContext.defaultParallelism


def partitions_for(spark: SparkSession, rows: int):
    """Shuffle in more partitions inside this block if ``rows`` need them: Spark merges small ones, but keeps large ones."""
    return state_partitions(spark, max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-rows // ROWS_PER_PARTITION)))


def start_file_sink(
    df: DataFrame,
    sink: str,
    checkpoint: str,
    trigger: dict | None = None,
    name: str | None = None,
    partitions: int | None = 0,
) -> StreamingQuery:
    """Append a stream to a Parquet folder with exactly-once commits.

    ``partitions`` is the shuffle (and state) partition count the query keeps
    for good: 0 means the cluster's default parallelism, None the session's
    setting. A micro-batch is a small slice of the data, so one partition per
    core suits it better than a batch job's setting.
    """
    writer = (
        df.writeStream.format("parquet")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(**(trigger or DEFAULT_TRIGGER))
    )
    if name:
        writer = writer.queryName(name)
    with state_partitions(df.sparkSession, _default_partitions(df) if partitions == 0 else partitions):
        return writer.start()


def start_batches(
    df: DataFrame,
    handler,
    checkpoint: str,
    trigger: dict | None = None,
    output_mode: str = "append",
    partitions: int | None = 0,
) -> StreamingQuery:
    """Run ``handler(batch_df, batch_id)`` for every micro-batch (``partitions`` as in :func:`start_file_sink`)."""
    writer = (
        df.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .outputMode(output_mode)
        .trigger(**(trigger or DEFAULT_TRIGGER))
    )
    with state_partitions(df.sparkSession, _default_partitions(df) if partitions == 0 else partitions):
        return writer.start()


def write_batch(df: DataFrame, folder: str, batch_id: int, partition_by: str | None = None) -> None:
    """Write one micro-batch's rows into ``folder/batch_id=<n>``, replacing a retried write."""
    if partition_by:
        # One task per partition value, so each value gets one file per batch.
        df.repartition(partition_by).write.mode("overwrite").partitionBy(partition_by).parquet(
            f"{folder}/batch_id={batch_id}"
        )
    else:
        df.write.mode("overwrite").parquet(f"{folder}/batch_id={batch_id}")


def read_log(spark: SparkSession, folder: str) -> DataFrame | None:
    """All rows of a change log with their ``batch_id``, or None before the first batch."""
    try:
        return spark.read.parquet(folder)
    except AnalysisException as e:
        if e.getCondition() not in NOTHING_WRITTEN:
            raise
        return None


def resolve_latest(log: DataFrame, keys: list[str], order) -> DataFrame:
    """Current value of each key: the row with the largest ``order``."""
    cols = [c for c in log.columns if c not in keys and c != "batch_id"]
    best = log.groupBy(*keys).agg(F.max_by(F.struct(*cols), order).alias("r"))
    return best.select(*keys, *[F.col(f"r.{c}").alias(c) for c in cols])


# ---------------------------------------------------------------- per-record streams


def spread(stream: DataFrame) -> DataFrame:
    """Each micro-batch over all cores: it may be a single file, and reading records as JSON takes far longer than moving them."""
    return stream.repartition(_default_partitions(stream))


def enriched_stream(stream: DataFrame, mode: str = H.COMPAT) -> DataFrame:
    """The consumer's enrichment on a stream: one output row per input row."""
    return consumer.enrich_records(spread(stream), mode)


def value_stream(stream: DataFrame, mode: str = H.COMPAT) -> DataFrame:
    """Each record's error or values on a stream, without the enriched envelope.

    A ``foreachBatch`` handler gets every column of its stream computed, used or not.
    """
    return consumer.record_values(spread(stream), mode)


def telemetry_stream(stream: DataFrame, registry: DataFrame, mode: str = H.COMPAT) -> DataFrame:
    """Enriched and routed rows on a stream (the registry is a fixed lookup)."""
    return consumer.stream_to_telemetry(spread(stream), registry, mode)


def fanout_handler(preview_dir: str, telemetry_dir: str, quarantine_dir: str, rows: int = 10):
    """``foreachBatch`` handler over enriched, routed rows (:func:`telemetry_stream`).

    The batch is computed once (persisted) and feeds the preview (first
    ``rows`` raw and enriched records), the telemetry sink and the quarantine.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        routed = batch.persist()
        try:
            raw = routed.orderBy(*KEY).limit(rows).select(F.lit("raw").alias("kind"), *KEY, F.col("data").alias("text"))
            good = routed.where(F.col("error").isNull())
            enriched = routed.where("enriched IS NOT NULL").orderBy(*KEY).limit(rows).select(
                F.lit("enriched").alias("kind"), *KEY, F.col("enriched").alias("text")
            )
            write_batch(raw.unionByName(enriched), preview_dir, batch_id)
            write_batch(
                good.select("request_id", *KEY, "station_code", "device_ref", "body", "published_at"),
                telemetry_dir,
                batch_id,
            )
            write_batch(consumer.reject_quarantine(routed), quarantine_dir, batch_id)
        finally:
            routed.unpersist()

    return handle


# ---------------------------------------------------------------- tables of current values


def accepted_stream(stream: DataFrame, mode: str = H.COMPAT) -> DataFrame:
    """The values of accepted records with a valid measurement day."""
    return SR.accepted_with_day(value_stream(stream, mode)).select(*SR.LATEST_COLUMNS)


def accepted_latest(accepted: DataFrame, keys: list[str]) -> DataFrame:
    """The latest of the accepted records (:func:`accepted_stream`) for each key."""
    cols = ["obs_day", "shard_id", "sequence_number", "published_at", "temp_mean_c", "humidity_pct", "heat_index_c", "alert"]
    cols = [c for c in cols if c not in keys]
    winners = accepted.groupBy(*keys).agg(F.max_by(F.struct(*cols), record_order()).alias("r"))
    return winners.select(*keys, *[F.col(f"r.{c}").alias(c) for c in cols])


def daily_count_handler(latest_dir: str, deltas_dir: str):
    """``foreachBatch`` upkeep of station-day values and per (day, alert) count changes.

    For each station-day touched by the batch the handler compares the
    batch's latest record with the value merged so far (from batches before
    this one, so a retried batch computes the same changes) and writes +1 for
    the new alert and -1 for the replaced one.
    """
    keys = ["station_code", "obs_day"]

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        incoming = accepted_latest(batch, keys).persist()
        try:
            # The days a batch touches are few (recent days plus late arrivals),
            # and the merged values are partitioned by day, so only those
            # partitions are read back.
            days = [r.obs_day for r in incoming.select("obs_day").distinct().collect()]
            log = read_log(spark, latest_dir)
            if log is not None and days:
                log = log.where(F.col("obs_day").isin(days) & (F.col("batch_id") < F.lit(batch_id))).drop("batch_id")
                before = resolve_latest(
                    log.join(incoming.select(*keys), keys, "left_semi"), keys, record_order()
                )
                both = incoming.alias("n").join(before.alias("o"), keys, "left")
                newer = F.col("o.published_at").isNull() | (_order_of("n") > _order_of("o"))
                changed = both.where(newer)
                plus = changed.select(F.col("obs_day"), F.col("n.alert").alias("alert"), F.lit(1).alias("delta"))
                minus = changed.where(F.col("o.alert").isNotNull()).select(
                    F.col("obs_day"), F.col("o.alert").alias("alert"), F.lit(-1).alias("delta")
                )
                deltas = plus.unionByName(minus)
            else:
                deltas = incoming.select("obs_day", "alert", F.lit(1).alias("delta"))
            write_batch(incoming, latest_dir, batch_id, partition_by="obs_day")
            write_batch(deltas.groupBy("obs_day", "alert").agg(F.sum("delta").alias("delta")), deltas_dir, batch_id)
        finally:
            incoming.unpersist()

    return handle


def _order_of(alias: str):
    return F.struct(
        F.col(f"{alias}.published_at"),
        F.length(F.regexp_replace(F.col(f"{alias}.sequence_number"), r"^0+(?=.)", "")),
        F.regexp_replace(F.col(f"{alias}.sequence_number"), r"^0+(?=.)", ""),
        F.col(f"{alias}.shard_id"),
    )


def read_daily_counts(spark: SparkSession, deltas_dir: str) -> DataFrame | None:
    log = read_log(spark, deltas_dir)
    if log is None:
        return None
    summed = log.groupBy("obs_day", "alert").agg(F.sum("delta").alias("stations"))
    return summed.where(F.col("stations") != F.lit(0)).select(
        "obs_day", "alert", F.col("stations").cast("bigint").alias("stations")
    )


def change_event_handler(history_dir: str, events_dir: str, tails_dir: str | None = None):
    """``foreachBatch`` upkeep of alert-change events per station in arrival order.

    Runs over accepted records (no error) of :func:`value_stream`. Each batch
    appends its records to a history log and each touched station's last
    record to a small tails log. For a station whose new records all come
    after its last record so far (the usual case), the events are those of
    the new records, looked back from that last record. A station that
    receives a record older than its last one has its events recomputed from
    the earliest new record on, reading its history; later records can then
    change their previous record. Events are written with an ``is_event``
    flag and readers take each record's latest flag.
    """
    tails_dir = tails_dir or f"{history_dir}_tails"
    cols = ["station_code", *KEY, "published_at", "alert"]

    def with_prev(slice_: DataFrame) -> DataFrame:
        return previous_in_order(
            slice_.withColumn("_day", F.to_date("published_at")), "station_code", "_order", "_day", ["alert"]
        )

    def events_of(prev: DataFrame) -> DataFrame:
        return prev.where(~F.col("_anchor")).select(
            "station_code",
            *KEY,
            "published_at",
            "prev_alert",
            "alert",
            (F.col("prev_alert").isNotNull() & (F.col("prev_alert") != F.col("alert"))).alias("is_event"),
        )

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # Stored before it is shuffled, so that its size is known.
        write_batch(batch.select(*cols), history_dir, batch_id)
        stored = spark.read.parquet(f"{history_dir}/batch_id={batch_id}")
        with partitions_for(spark, stored.count()):
            add_events(stored, batch_id)

    def add_events(batch: DataFrame, batch_id: int) -> None:
        spark, compared = batch.sparkSession, 0
        new = batch.dropDuplicates(KEY).withColumn("_order", record_order()).persist()
        try:
            first_new = new.groupBy("station_code").agg(F.min("_order").alias("_lo"))
            tails_log = read_log(spark, tails_dir)
            if tails_log is None:
                tails = spark.createDataFrame([], new.schema).drop("_order").withColumn("_order", record_order())
            else:
                earlier = tails_log.where(F.col("batch_id") < F.lit(batch_id)).drop("batch_id")
                tails = resolve_latest(earlier.join(first_new.select("station_code"), "station_code", "left_semi"), ["station_code"], record_order())
                tails = tails.withColumn("_order", record_order())
            placed = first_new.join(tails.select("station_code", F.col("_order").alias("_tail")), "station_code", "left")
            in_order = placed.where(F.col("_tail").isNull() | (F.col("_lo") > F.col("_tail"))).select("station_code")
            late = placed.where(F.col("_tail").isNotNull() & (F.col("_lo") <= F.col("_tail"))).select("station_code", "_lo")

            # Stations whose new records all follow their last record: the batch and that record.
            simple = new.join(in_order, "station_code", "left_semi").withColumn("_anchor", F.lit(False)).unionByName(
                tails.join(in_order, "station_code", "left_semi").withColumn("_anchor", F.lit(True))
            )
            events = events_of(with_prev(simple))
            late = late.persist()
            if late.limit(1).count() > 0:
                # Stations with a record older than their last one: history from the earliest new record on.
                history = read_log(spark, history_dir).where(F.col("batch_id") <= F.lit(batch_id)).drop("batch_id")
                compared = history.count()
                touched = history.join(late, "station_code", "inner").dropDuplicates(KEY).withColumn("_order", record_order())
                tail_part = touched.where(F.col("_order") >= F.col("_lo")).drop("_lo").withColumn("_anchor", F.lit(False))
                before = (
                    touched.where(F.col("_order") < F.col("_lo"))
                    .groupBy("station_code")
                    .agg(F.max_by(F.struct(*KEY, "published_at", "alert", "_order"), F.col("_order")).alias("p"))
                    .select("station_code", "p.*")
                    .withColumn("_anchor", F.lit(True))
                )
                events = events.unionByName(events_of(with_prev(tail_part.unionByName(before))))
            with partitions_for(spark, compared):
                write_batch(events, events_dir, batch_id)
            last = new.groupBy("station_code").agg(F.max_by(F.struct(*KEY, "published_at", "alert"), F.col("_order")).alias("r"))
            last = last.select("station_code", "r.*")
            write_batch(last, tails_dir, batch_id)
            late.unpersist()
        finally:
            new.unpersist()

    return handle


def read_change_events(spark: SparkSession, events_dir: str) -> DataFrame | None:
    log = read_log(spark, events_dir)
    if log is None:
        return None
    cols = ["station_code", "published_at", "prev_alert", "alert", "is_event"]
    latest = log.groupBy(*KEY).agg(F.max_by(F.struct(*cols), F.col("batch_id")).alias("r"))
    out = latest.select(*KEY, *[F.col(f"r.{c}").alias(c) for c in cols]).where(F.col("is_event"))
    return out.select("station_code", *KEY, "published_at", "prev_alert", "alert")


def hourly_count_handler(table_dir: str):
    """``foreachBatch`` handler for update-mode hourly counts: each batch's updated windows."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, table_dir, batch_id)

    return handle


def hourly_counts_stream(stream: DataFrame, registry: DataFrame, mode: str = H.COMPAT) -> DataFrame:
    """Running accepted and rejected counts per UTC hour of arrival (no watermark: late rows still count)."""
    rows = telemetry_stream(stream, registry, mode)
    return SR.hourly_record_counts(rows)


def read_hourly_counts(spark: SparkSession, table_dir: str) -> DataFrame | None:
    log = read_log(spark, table_dir)
    if log is None:
        return None
    return resolve_latest(log, ["window_start"], F.col("batch_id"))


def state_feed_stream(stream: DataFrame, catalog: DataFrame, state: str = "PE", mode: str = H.COMPAT) -> DataFrame:
    """Danger-level records of one state's listed stations, copies dropped as the stream is read."""
    listed = ingest.filter_stations_by_state(catalog, state).select("station_code").distinct()
    enriched = enriched_stream(stream, mode)
    danger = enriched.where(F.col("error").isNull() & F.col("alert").isin(*H.DANGER_LEVELS))
    kept = danger.join(broadcast_if_small(listed), "station_code", "left_semi")
    return kept.select(*KEY, "station_code", "obs_date_text", "heat_index_c", "alert", "published_at").dropDuplicates(KEY)
