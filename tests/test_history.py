"""Histories of station-days, and the compacted change log that they are read from."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F
from termica.sources import tables as T
from termica.streaming import history
from termica.streaming import jobs as SJ
from termica.streaming.change_log import ChangeLog

DAY = dt.date(2024, 1, 15)
SCHEMA = (
    "station_code string, obs_day date, shard_id string, sequence_number string, published_at timestamp, "
    "temp_mean_c double, humidity_pct double, heat_index_c double, alert string"
)


def records(count, seed):
    """Made-up records of two station-days with few values, so that many follow an equal one."""
    rng = random.Random(seed)
    at = dt.datetime(2024, 1, 16)
    rows = []
    for n in range(count):
        value = rng.choice([None, 28.0, 30.0])
        arrived = at + dt.timedelta(minutes=rng.randrange(300))
        rows.append((rng.choice("AB"), DAY, "s", str(n), arrived, value, 50.0, value, "NORMAL"))
    return rows


def plain_versions(rows):
    found = {}
    for r in sorted(rows, key=lambda r: (r[4], int(r[3]))):
        versions = found.setdefault((r[0], r[1]), [])
        if not versions or versions[-1][-1][5:8] != r[5:8]:
            versions.append([r])
        else:
            versions[-1].append(r)
    return {
        (*key, i + 1, v[0][4], versions[i + 1][0][4] if i + 1 < len(versions) else None, *v[0][5:])
        for key, versions in found.items()
        for i, v in enumerate(versions)
    }


def test_versions_in_any_order_and_any_batches(spark, tmp_path):
    rows = records(120, 1)
    mixed = rows + rows[:20]
    random.Random(2).shuffle(mixed)
    log = ChangeLog(str(tmp_path), history.distinct_records, every=2)
    for batch in range(7):
        log.write(spark.createDataFrame(mixed[batch * 20 : batch * 20 + 20], SCHEMA), batch)
    got = history.versions(log.read(spark))
    assert {tuple(r) for r in got.collect()} == plain_versions(rows)
    assert len(log.read(spark).inputFiles()) < 20
    instant = dt.datetime(2024, 1, 16, 2)
    known = history.known_at(got, F.lit(instant))
    expected = {v for v in plain_versions(rows) if v[3] <= instant and (v[4] is None or v[4] > instant)}
    assert {tuple(r) for r in known.collect()} == expected


def test_records_are_read_once_and_copies_open_no_version(spark):
    rows = records(120, 4)
    got = history.versions(spark.createDataFrame(rows + rows[:40], SCHEMA))
    assert {tuple(r) for r in got.collect()} == plain_versions(rows) and got.count() == len(plain_versions(rows))
    assert got._jdf.queryExecution().optimizedPlan().collectLeaves().size() == 1


def test_a_crash_while_merging_leaves_the_table_whole(spark, tmp_path, monkeypatch):
    rows = records(30, 3)
    log = ChangeLog(str(tmp_path), history.distinct_records, every=1)
    log.write(spark.createDataFrame(rows[:10], SCHEMA), 0)
    monkeypatch.setattr("termica.sources.files.replace_file", lambda *args: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        log.write(spark.createDataFrame(rows[10:20], SCHEMA), 1)
    assert log.read(spark).count() == 10
    monkeypatch.undo()
    # The batch is tried again, and once more after it was written.
    for batch, part in ((1, rows[10:20]), (1, rows[10:20]), (2, rows[20:])):
        log.write(spark.createDataFrame(part, SCHEMA), batch)
    assert {r.sequence_number for r in log.read(spark).collect()} == {r[3] for r in rows}


def test_no_records_give_no_history(spark, sf0001, tmp_path):
    T.read_table(spark, sf0001, T.STREAM_RECORDS).limit(0).write.parquet(T.table_path(str(tmp_path), T.STREAM_RECORDS))
    assert SJ.station_day_history(spark, str(tmp_path)).count() == 0
