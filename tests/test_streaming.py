"""Streams give the batch results, however rows fall into batches and across restarts."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from termica import queries as Q
from termica.functions import heat as H
from termica.plans import consumer
from termica.sources import tables as T
from termica.streaming import jobs as SJ
from termica.streaming import pipelines as P


@pytest.fixture(scope="module")
def landed(spark, sf0001, tmp_path_factory):
    """The small tables, with the records in six files by arrival time."""
    root = str(tmp_path_factory.mktemp("landed"))
    for name in (T.STATION_CATALOG, T.DEVICE_REGISTRY, T.DAILY_FETCHES):
        T.read_table(spark, sf0001, name).write.parquet(T.table_path(root, name))
    records = T.read_table(spark, sf0001, T.STREAM_RECORDS).repartitionByRange(6, "published_at")
    records.write.parquet(T.table_path(root, T.STREAM_RECORDS))
    return root


@pytest.fixture(autouse=True)
def two_files_per_batch(monkeypatch):
    monkeypatch.setattr(SJ, "FILES_PER_BATCH", 2)


def bag(df, cols):
    return Counter(tuple(r) for r in df.select(*cols).collect())


def test_stream_enrich_equals_batch(spark, landed):
    cols = ["shard_id", "sequence_number", "station_code", "error", "heat_index_c", "alert", "enriched"]
    assert bag(SJ.stream_enrich(spark, landed), cols) == bag(Q.enrich_records(spark, landed), cols)


def test_stream_resume_loses_and_repeats_nothing(spark, landed):
    cols = ["shard_id", "sequence_number", "station_code", "error", "heat_index_c", "alert"]
    assert bag(SJ.stream_resume(spark, landed), cols) == bag(Q.enrich_records(spark, landed), cols)


def test_record_stream_source_keeps_its_start(spark, landed):
    got = SJ.record_stream_source(spark, landed, start_at="2024-02-15 00:00:00")
    recs = T.stream_records(spark, landed)
    expected = recs.where(F.col("published_at") >= F.lit("2024-02-15 00:00:00Z").cast("timestamp"))
    assert bag(got, T.RECORD_COLUMNS) == bag(expected, T.RECORD_COLUMNS)


def test_streams_read_a_table_of_one_file(spark, sf0001):
    assert SJ.stream_quarantine(spark, sf0001).count() == Q.reject_quarantine(spark, sf0001).count()


def test_batches_are_bounded_by_bytes(spark, landed, monkeypatch):
    monkeypatch.setattr(SJ, "FILES_PER_BATCH", None)
    monkeypatch.setattr(SJ, "BYTES_PER_BATCH", 1)
    assert SJ.preview_batches(spark, landed).select("batch_id").distinct().count() == 6


def test_a_resumed_application_reads_nothing_twice(spark, landed):
    assert SJ.stream_resume(spark, landed).count() == SJ.stream_resume(spark, landed).count()


def test_a_restart_has_files_left_to_read(spark, landed, monkeypatch):
    monkeypatch.setattr(SJ, "FILES_PER_BATCH", 1000)
    start, runs = P.start_file_sink, []
    monkeypatch.setattr(P, "start_file_sink", lambda *args: runs.append(start(*args)) or runs[-1])
    # No other test resumes in this mode, so the stream starts at the table's beginning.
    rows = SJ.stream_resume(spark, landed, H.CORRECTED)
    assert rows.count() == Q.enrich_records(spark, landed).count()
    assert sum(p.numInputRows for r in runs[1:] for p in r.recentProgress) > 0


def test_preview_shows_enriched_records_without_a_device(spark, landed, tmp_path):
    unrouted = Q._telemetry(spark, landed).where("error = 'unknown_station'")
    P.fanout_handler(*[str(tmp_path / d) for d in ("preview", "telemetry", "quarantine")])(unrouted, 0)
    shown = P.read_log(spark, str(tmp_path / "preview")).where("kind = 'enriched' AND text IS NOT NULL")
    assert shown.count() == 10


def test_only_a_log_without_files_counts_as_empty(spark, tmp_path):
    assert P.read_log(spark, str(tmp_path / "none")) is None
    (tmp_path / "broken").mkdir()
    (tmp_path / "broken" / "part-0.parquet").write_text("not a table: made up for this test")
    with pytest.raises(Exception, match="(?i)footer|parquet"):
        P.read_log(spark, str(tmp_path / "broken"))


def test_a_batch_of_one_file_is_enriched_on_all_cores(spark, sf0001, tmp_path):
    stream, parts = SJ._Run(spark, "spread", sf0001, str(tmp_path)).stream(), []
    handler = lambda batch, _: parts.append(batch.rdd.getNumPartitions())
    SJ._finish(P.start_batches(P.accepted_stream(stream), handler, str(tmp_path / "checkpoint"), SJ.FINITE))
    assert parts == [spark.sparkContext.defaultParallelism]


def test_tables_of_values_do_not_write_envelopes(spark, odd, tmp_path):
    records = T.stream_records(spark, odd)
    values = consumer.record_values(records)
    assert values.columns == list(consumer.VALUE_COLUMNS)
    enriched = consumer.enrich_records(records).select(*consumer.VALUE_COLUMNS)
    assert values.exceptAll(enriched).count() == enriched.exceptAll(values).count() == 0
    stream = SJ._Run(spark, "values", odd, str(tmp_path)).stream()
    assert "to_json" not in P.accepted_stream(stream)._jdf.queryExecution().analyzed().toString()


def test_change_events_are_found_in_more_parts_as_records_add_up(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(P, "ROWS_PER_PARTITION", 10, raising=False)
    write, parts = P.write_batch, []

    def counted(df, folder, batch_id, partition_by=None):
        if folder.endswith("events"):
            parts.append(df.rdd.getNumPartitions())
        write(df, folder, batch_id, partition_by)

    monkeypatch.setattr(P, "write_batch", counted)
    handle = P.change_event_handler(str(tmp_path / "history"), str(tmp_path / "events"))
    # Made up for the test: a record an hour, whose alert changes every third hour; the odd hours come late.
    alert = F.concat(F.lit("level "), F.floor(F.col("id") / 3).cast("string"))
    at = F.timestamp_seconds(F.col("id") * 3600)
    columns = [F.lit("A1").alias("station_code"), F.lit("s").alias("shard_id"), F.col("id").cast("string").alias("sequence_number")]
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")  # so that small parts stay apart
    records = session.range(600).select("id", *columns, at.alias("published_at"), alert.alias("alert"))
    for late in (0, 1):
        handle(records.where(F.col("id") % 2 == late), late)
    assert parts[0] >= 300 / 10 and parts[1] >= 600 / 10
    found = P.read_change_events(spark, str(tmp_path / "events")).collect()
    assert sorted(int(r.sequence_number) for r in found) == list(range(3, 600, 3))
