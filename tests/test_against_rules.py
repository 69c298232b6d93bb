"""The Spark jobs against a row-at-a-time statement of the rules, on the given tables."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

from termica import queries as Q
from tests import row_rules as R


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_dir):
    return f"{data_dir}/{request.param}"


def rows(root, table):
    return pq.read_table(f"{root}/{table}.parquet").to_pylist()


def test_first_reading_per_station(spark, root):
    expected = R.first_readings(rows(root, "daily_fetches"))
    got = {
        (r.station_code, r.obs_day): (r.fetch_id, r.temp_mean, r.temp_min, r.temp_max, r.humidity, r.obs_date_text, r.station_name)
        for r in Q.first_reading_per_station(spark, root).collect()
    }
    assert got == expected


@pytest.mark.parametrize("mode", ["compat", "corrected"])
def test_heat_index_and_alert(spark, root, mode):
    readings = R.first_readings(rows(root, "daily_fetches"))
    expected = {k: R.heat_of(v[1:5], mode)[2:] for k, v in readings.items()}
    got = {(r.station_code, r.obs_day): (r.heat_index_c, r.alert) for r in Q.classify_heat_alerts(spark, root, mode).collect()}
    assert got == expected


def test_regime_counts_sum_to_readings(spark, root):
    total = sum(r.readings for r in Q.heat_index_regimes(spark, root).collect())
    assert total == Q.first_reading_per_station(spark, root).count()


def test_decode_envelopes(spark, root):
    expected = Counter()
    for r in rows(root, "stream_records"):
        err, code, fields = R.decode(r["data"])
        texts = tuple(R.text(fields.get(k)) for k in R.KEYS) if fields is not None else (None,) * 6
        expected[(r["shard_id"], r["sequence_number"], code, err, *texts)] += 1
    got = Counter(
        (r.shard_id, r.sequence_number, r.station_code, r.error, r.temp_mean, r.temp_min, r.temp_max, r.humidity, r.obs_date_text, r.station_name)
        for r in Q.decode_envelopes(spark, root).collect()
    )
    assert got == expected


def test_enrich_records(spark, root):
    expected = Counter()
    for r in rows(root, "stream_records"):
        err, code, fields = R.decode(r["data"])
        if err is None:
            t = [R.text(fields.get(k)) for k in R.KEYS[:4]]
            junk = [x is not None and R.number(x) is None for x in t]
            mean, imputed, h, a = R.heat_of(t)
            mean_present = t[0] is not None or imputed
            if (junk[0] and t[3] is not None) or (junk[3] and mean_present) or (t[0] is None and t[1] is not None and t[2] is not None and (junk[1] or junk[2])):
                err = "bad_number"
        if err is None:
            expected[(r["shard_id"], r["sequence_number"], code, None, mean, h, a)] += 1
        else:
            expected[(r["shard_id"], r["sequence_number"], code, err, None, None, None)] += 1
    got = Counter(
        (r.shard_id, r.sequence_number, r.station_code, r.error, r.temp_mean_c, r.heat_index_c, r.alert)
        for r in Q.enrich_records(spark, root).collect()
    )
    assert got == expected


def test_daily_heat_alerts_rows(spark, root):
    import datetime as dt

    day = dt.date(2024, 1, 15)
    catalog = rows(root, "station_catalog")
    readings = R.first_readings(rows(root, "daily_fetches"))
    expected = Counter()
    for e in catalog:
        if e["state"] != "PE":
            continue
        k = (e["station_code"], day)
        if k in readings:
            mean, _, h, a = R.heat_of(readings[k][1:5])
            expected[(e["station_code"], e["station_type"], readings[k][6], mean, h, a)] += 1
    got = Counter(
        (r.station_code, r.station_type, r.station_name, r.temp_mean_c, r.heat_index_c, r.alert)
        for r in Q.daily_heat_alerts(spark, root, as_of="2024-01-16 12:00:00").collect()
    )
    assert got == expected
