"""Streams that keep a position for each shard."""

from collections import Counter

import pyarrow as pa
from termica.sources import files, positions
from termica.sources import tables as T
from termica.streaming import pipelines as P

SCHEMA = "sequence_number string, shard_id string, partition_key string, data string, published_at timestamp"


def append(spark, folder, numbers):
    rows = [(str(n), "a", "k", f"text {n}", None) for n in numbers]
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def run(spark, tmp_path, most, **how):
    """Start a stream over the folder ``log`` for one batch, again and again until nothing is left; the batches' rows."""
    batches = []
    while True:
        shards = positions.ParquetShards(str(tmp_path / "log"))
        stream = positions.record_stream(spark, shards, str(tmp_path / "at"), most, **how)
        query = P.start_file_sink(stream, str(tmp_path / "out"), str(tmp_path / "ck"), {"availableNow": True})
        query.awaitTermination()
        rows = sum(p.numInputRows for p in query.recentProgress)
        if not rows:
            return batches
        batches.append(rows)


def test_one_file_gives_several_batches_and_a_restart_goes_on(spark, tmp_path):
    log, sink = str(tmp_path / "log"), str(tmp_path / "out")
    append(spark, log, range(10))
    assert run(spark, tmp_path, 4) == [4, 4, 2]
    append(spark, log, range(10, 15))
    assert run(spark, tmp_path, 4) == [4, 1]
    assert run(spark, tmp_path, 4) == []
    assert Counter(r.sequence_number for r in spark.read.parquet(sink).collect()) == Counter(map(str, range(15)))


def test_an_end_that_was_handed_out_but_never_used_loses_nothing(spark, tmp_path):
    append(spark, str(tmp_path / "log"), range(10))
    assert run(spark, tmp_path, 10) == [10]
    append(spark, str(tmp_path / "log"), range(10, 20))
    # As if the stream was ended between asking for the next batch and writing it down.
    positions._Reader(positions.ParquetShards(str(tmp_path / "log")), str(tmp_path / "at"), 3, False).latestOffset()
    assert run(spark, tmp_path, 3) == [6, 3, 1]
    got = Counter(r.sequence_number for r in spark.read.parquet(str(tmp_path / "out")).collect())
    assert got == Counter(map(str, range(20)))


def test_a_stream_can_start_after_the_latest_record(spark, tmp_path):
    append(spark, str(tmp_path / "log"), range(5))
    assert run(spark, tmp_path, 100, from_latest=True) == []
    append(spark, str(tmp_path / "log"), range(5, 8))
    assert run(spark, tmp_path, 100, from_latest=True) == [3]


def test_ranges_cross_row_groups(spark, tmp_path):
    import pyarrow.parquet as pq

    table = pa.table({c: [str(i) for i in range(25)] for c in T.RECORD_COLUMNS if c != "published_at"})
    table = table.append_column("published_at", pa.nulls(25, pa.timestamp("us", "UTC")))
    pq.write_table(table, tmp_path / "one.parquet", row_group_size=10)
    shards = positions.ParquetShards(str(tmp_path / "one.parquet"))
    ((shard, end),) = shards.ends().items()
    assert end == 25
    got = pa.Table.from_batches(shards.read(shard, 8, 21)).column("sequence_number").to_pylist()
    assert got == [str(i) for i in range(8, 21)]


def test_a_file_system_that_only_spark_can_open_is_told_apart(tmp_path):
    assert files.can_open(str(tmp_path)) and files.can_open(f"file://{tmp_path}")
    assert not files.can_open("onlyspark://records/table")
