"""Row-level jobs against row-at-a-time Python over the given tables."""

import json
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from termica import queries as Q
from tests import row_rules as R
from tests.test_reports_against_rules import accepted_records, home_states, readings_with_heat


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_dir):
    return f"{data_dir}/{request.param}"


def rows(root, table):
    return pq.read_table(f"{root}/{table}.parquet").to_pylist()


def test_split_and_scan(spark, root):
    expected_outcome, expected_scan = {}, Counter()
    for r in rows(root, "daily_fetches"):
        if r["http_status"] != 200:
            expected_outcome[r["fetch_id"]] = "fetch_failed"
            continue
        try:
            o = R.loads(r["body"]) if r["body"] is not None else None
        except ValueError:
            o = None
        if not isinstance(o, list):
            expected_outcome[r["fetch_id"]] = "bad_body"
            continue
        expected_outcome[r["fetch_id"]] = "usable" if o and isinstance(o[0], dict) else "no_reading"
        for pos, e in enumerate(o):
            texts = tuple(R.text(e.get(k)) for k in R.KEYS) if isinstance(e, dict) else (None,) * 6
            expected_scan[(r["fetch_id"], pos, isinstance(e, dict), *texts)] += 1
    got = {r.fetch_id: r.outcome for r in Q.split_failed_fetches(spark, root).collect()}
    assert got == expected_outcome
    scan = Counter(
        (r.fetch_id, r.pos, r.is_object, r.temp_mean, r.temp_min, r.temp_max, r.humidity, r.obs_date_text, r.station_name)
        for r in Q.daily_readings_scan(spark, root).collect()
    )
    assert scan == expected_scan
    projected = Q.project_readings(spark, root).count()
    assert projected == sum(n for k, n in expected_scan.items() if k[2])


def test_join_and_backfill(spark, root):
    catalog = rows(root, "station_catalog")
    readings = readings_with_heat(root)
    expected = Counter()
    for e in catalog:
        for (code, day), (v, _) in readings.items():
            if code == e["station_code"]:
                expected[(code, e["station_type"], e["state"], day, v[0])] += 1
    got = Counter(tuple(r) for r in Q.join_station_readings(spark, root).collect())
    assert got == expected
    listed = {e["station_code"] for e in catalog if e["state"] == "PE"}
    backfill = {(code, day): (v[6], heat[0], heat[2], heat[3]) for (code, day), (v, heat) in readings.items() if code in listed}
    got = {(r.station_code, r.obs_day): (r.station_name, r.temp_mean_c, r.heat_index_c, r.alert) for r in Q.heat_alert_backfill(spark, root).collect()}
    assert got == backfill


def test_monthly_imputation_and_unrouted(spark, root):
    readings = readings_with_heat(root)
    monthly = defaultdict(list)
    for (code, day), (v, heat) in readings.items():
        monthly[(code, day.replace(day=1))].append((v, heat))
    got = {(r.station_code, r.month): r for r in Q.station_monthly_summary(spark, root).collect()}
    assert set(got) == set(monthly)
    for k, items in monthly.items():
        idx = [h[2] for _, h in items if h[2] is not None]
        g = got[k]
        assert (g.reading_days, g.index_days, g.danger_days, g.imputed_days) == (
            len(items), len(idx), sum(h[3] in ("PERIGO", "PERIGO EXTREMO") for _, h in items), sum(h[1] for _, h in items))
        assert g.max_heat_index_c == (max(idx) if idx else None)
        assert (g.avg_heat_index_c is None) == (not idx) and (not idx or abs(g.avg_heat_index_c - sum(idx) / len(idx)) < 1e-9)
    home = home_states(rows(root, "station_catalog"))
    imp = defaultdict(lambda: [0, 0, 0, 0, 0])
    for (code, day), (v, heat) in readings.items():
        t = imp[home.get(code)]
        t[0] += 1
        t[1] += v[1] is None
        t[2] += heat[1]
        t[3] += v[1] is None and not heat[1]
        t[4] += v[1] is not None and R.number(v[1]) is None
    got = {r.state: [r.readings, r.mean_missing, r.imputed, r.not_imputable, r.mean_junk] for r in Q.imputation_summary(spark, root).collect()}
    assert got == dict(imp)
    catalog = rows(root, "station_catalog")
    listed = {e["station_code"] for e in catalog if e["state"] == "PE"}
    devices = {d["station_code"] for d in rows(root, "device_registry")}
    unrouted = defaultdict(list)
    for (code, day) in readings:
        if code in listed and code not in devices:
            unrouted[code].append(day)
    got = {r.station_code: (r.reading_days, r.last_day) for r in Q.unrouted_stations(spark, root).collect()}
    assert got == {c: (len(d), max(d)) for c, d in unrouted.items()}


def test_routing_bodies_and_markers(spark, root):
    accepted = accepted_records(root)
    devices = {d["station_code"]: d["device_ref"] for d in rows(root, "device_registry")}
    copies = Counter((r["shard_id"], r["sequence_number"]) for r in rows(root, "stream_records"))
    routed = Counter()
    for k, r in accepted.items():
        routed[(k[0], k[1], r["station_code"], devices.get(r["station_code"]))] += copies[k]
    got = Counter((r.shard_id, r.sequence_number, r.station_code, r.device_ref) for r in Q.route_to_devices(spark, root).collect())
    assert got == routed
    requests = Q.build_telemetry_requests(spark, root).collect()
    assert len(requests) == sum(n for k, n in routed.items() if k[3] is not None)
    for q in requests[:300]:
        rec = accepted[(q.shard_id, q.sequence_number)]
        _, _, fields = R.decode(rec["data"])
        body = json.loads(q.body)
        assert q.request_id == f"{q.shard_id}/{q.sequence_number}" and len(body) == 1
        exp = {k: v for k, v in fields.items() if k not in ("HI", "HI_ALERTA")}
        mean, imputed, h, a = R.heat_of(rec["texts"][:4])
        if imputed:
            exp["TEMP_MED"] = mean
        exp = {k: ("N/A" if v is None else v) for k, v in exp.items()}
        exp["HI"] = "N/A" if h is None else h
        exp["HI_ALERTA"] = a
        assert body[0] == exp
    markers = Q.fill_missing_markers(spark, root).collect()
    for m in markers[:300]:
        vals = [m.temp_mean, m.temp_min, m.temp_max, m.humidity, m.obs_date_text, m.station_name]
        assert None not in vals
