"""Report jobs against row-at-a-time Python over the given tables."""

import datetime as dt
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from termica import queries as Q
from tests import row_rules as R


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_dir):
    return f"{data_dir}/{request.param}"


def rows(root, table):
    return pq.read_table(f"{root}/{table}.parquet").to_pylist()


def usable(r):
    if r["http_status"] != 200 or r["body"] is None:
        return None
    try:
        o = R.loads(r["body"])
    except ValueError:
        return None
    if not isinstance(o, list) or not o or not isinstance(o[0], dict):
        return None
    return o[0]


def home_states(catalog):
    counts = defaultdict(Counter)
    for e in catalog:
        if e["state"] is not None:
            counts[e["station_code"]][e["state"].strip().upper()] += 1
    return {k: sorted(c.items(), key=lambda kv: (-kv[1], kv[0]))[0][0] for k, c in counts.items()}


def test_fetch_retry_resolution(spark, root):
    groups = defaultdict(list)
    for r in rows(root, "daily_fetches"):
        groups[(r["station_code"], r["request_day"])].append(r)
    expected = {}
    for k, rs in groups.items():
        ok = [(r, usable(r)) for r in rs]
        ok = [(r, e) for r, e in ok if e is not None]
        chosen = max(ok, key=lambda p: (p[0]["fetched_at"], p[0]["fetch_id"]))[0] if ok else None
        versions = {tuple(R.text(e.get(x)) for x in R.KEYS) for _, e in ok}
        expected[k] = (len(rs), len(ok), len({r["run_id"] for r in rs}), min(r["fetched_at"] for r in rs),
                       chosen["fetch_id"] if chosen else None, len(versions) > 1)
    got = {
        (r.station_code, r.request_day): (r.attempts, r.usable_attempts, r.runs, r.first_fetched_at, r.chosen_fetch_id, r.revised)
        for r in Q.fetch_retry_resolution(spark, root).collect()
    }
    assert set(got) == set(expected)
    for k in expected:
        e, g = expected[k], got[k]
        assert (e[0], e[1], e[2], e[4], e[5]) == (g[0], g[1], g[2], g[4], g[5]), k
        assert e[3].replace(tzinfo=None) == g[3].replace(tzinfo=None) if g[3].tzinfo is None else e[3] == g[3]


def accepted_records(root):
    out = {}
    for r in rows(root, "stream_records"):
        err, code, fields = R.decode(r["data"])
        if err is not None:
            continue
        t = [R.text(fields.get(k)) for k in R.KEYS]
        junk = [x is not None and R.number(x) is None for x in t[:4]]
        mean, imputed, h, a = R.heat_of(t[:4])
        mean_present = t[0] is not None or imputed
        if (junk[0] and t[3] is not None) or (junk[3] and mean_present) or (t[0] is None and t[1] is not None and t[2] is not None and (junk[1] or junk[2])):
            continue
        out[(r["shard_id"], r["sequence_number"])] = dict(r, station_code=code, texts=t, heat=h, alert=a)
    return out


def valid_day(text):
    import re

    if text is None or not re.fullmatch(r"\d{4}-\d{2}-\d{2}", text):
        return None
    try:
        return dt.date.fromisoformat(text)
    except ValueError:
        return None


def order(r):
    s = r["sequence_number"].lstrip("0") or "0"
    return (r["published_at"], len(s), s, r["shard_id"])


def readings_with_heat(root, mode="compat"):
    return {k: (v, R.heat_of(v[1:5], mode)) for k, v in R.first_readings(rows(root, "daily_fetches")).items()}


def test_alert_counts_by_state_day(spark, root):
    home = home_states(rows(root, "station_catalog"))
    expected = Counter((home.get(code), day, heat[3]) for (code, day), (_, heat) in readings_with_heat(root).items())
    got = {(r.state, r.obs_day, r.alert): r.stations for r in Q.alert_counts_by_state_day(spark, root).collect()}
    assert got == dict(expected)


def test_hottest_top_k(spark, root):
    home = home_states(rows(root, "station_catalog"))
    per_state = defaultdict(list)
    for (code, day), (_, heat) in readings_with_heat(root).items():
        if heat[2] is not None and home.get(code) is not None:
            per_state[home[code]].append((-heat[2], code, day))
    expected = {}
    for st, items in per_state.items():
        for rank, (neg, code, day) in enumerate(sorted(items)[:10], 1):
            expected[(st, rank)] = (code, day, -neg)
    got = {(r.state, r.rank): (r.station_code, r.obs_day, r.heat_index_c) for r in Q.hottest_station_days_top_k(spark, root).collect()}
    assert got == expected


def test_spells_and_transitions(spark, root):
    by_station = defaultdict(dict)
    for (code, day), (_, heat) in readings_with_heat(root).items():
        by_station[code][day] = heat
    spells, transitions = set(), set()
    for code, days in by_station.items():
        ordered = sorted(days)
        for prev, cur in zip(ordered, ordered[1:]):
            if days[prev][3] != days[cur][3]:
                transitions.add((code, cur, days[cur][3], prev, days[prev][3], (cur - prev).days))
        run = []
        for d in ordered + [None]:
            hot = d is not None and days[d][3] in ("CAUTELA EXTREMA", "PERIGO", "PERIGO EXTREMO")
            if hot and run and (d - run[-1]).days == 1:
                run.append(d)
                continue
            if len(run) >= 3:
                spells.add((code, run[0], run[-1], len(run), max(days[x][2] for x in run)))
            run = [d] if hot else []
    got_s = {(r.station_code, r.start_day, r.end_day, r.days, r.max_heat_index_c) for r in Q.heat_wave_spells(spark, root).collect()}
    got_t = {tuple(r) for r in Q.alert_transitions(spark, root).collect()}
    assert got_s == spells
    assert got_t == transitions


def test_missing_readings_report(spark, root):
    fetches = rows(root, "daily_fetches")
    readings = R.first_readings(fetches)
    lo = min(r["request_day"] for r in fetches)
    hi = max(r["request_day"] for r in fetches)
    since = defaultdict(list)
    for e in rows(root, "station_catalog"):
        since[e["station_code"]].append(e["operating_since"])
    tried = defaultdict(list)
    for r in fetches:
        tried[(r["station_code"], r["request_day"])].append(r)
    expected = {}
    for code, dates in since.items():
        known = [d for d in dates if d is not None]
        start = max(min(known), lo) if known else lo
        d = start
        while d <= hi:
            if (code, d) not in readings:
                fs = tried.get((code, d), [])
                reason = "not_fetched" if not fs else ("no_reading" if any(f["http_status"] == 200 for f in fs) else "fetch_failed")
                expected[(code, d)] = (reason, len(fs))
            d += dt.timedelta(days=1)
    got = {(r.station_code, r.obs_day): (r.reason, r.attempts) for r in Q.missing_readings_report(spark, root).collect()}
    assert got == expected
