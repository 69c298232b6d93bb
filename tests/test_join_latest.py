"""Joins to the latest earlier row, against a plain search."""

import random
from datetime import datetime, timedelta

from termica import queries as Q
from termica.functions import heat as H
from termica.operators.measures import classify_heat_alerts, compute_heat_index
from termica.operators.sequence import join_latest
from termica.plans import consumer
from termica.sources import tables as T


def test_join_latest_equals_a_search(spark):
    r, start = random.Random(3), datetime(1969, 12, 28)
    at = lambda: start + timedelta(hours=r.randrange(240))
    left = [(i, r.choice(["a", "b", "c", None]), at()) for i in range(200)]
    right = [(k, t, f"{k}{t}") for k, t in {(r.choice(["a", "b", None]), at()) for _ in range(40)}]
    found = join_latest(
        spark.createDataFrame(left, "id int, key string, at timestamp"),
        spark.createDataFrame(right, "key string, seen timestamp, what string"),
        "key", "at", "seen", ["what"],
    )
    expected = set()
    for i, key, when in left:
        seen, what = max(((t, w) for k, t, w in right if key and k == key and t <= when), default=(None, None))
        expected.add((i, key, when, seen, what))
    rows = [tuple(x) for x in found.collect()]
    assert len(rows) == len(left) and set(rows) == expected


def test_current_conditions_come_from_the_latest_hour(spark, odd):
    hours = {}
    for x in T.hourly_observations(spark, odd).collect():
        hours[x.station_code, x.observed_at] = max(hours.get((x.station_code, x.observed_at), (-1,)), (x.revision, x.temp_c, x.humidity_pct), key=lambda v: v[0])
    whole = [(k, t, a, b) for (k, t), (_, a, b) in hours.items() if a is not None and b is not None and a == a and b == b]
    frame = spark.createDataFrame(whole, "station_code string, observed_at timestamp, temp_mean_c double, humidity_pct double")
    heat = classify_heat_alerts(compute_heat_index(frame, H.CORRECTED), H.CORRECTED)
    by_station = {}
    for x in heat.collect():
        by_station.setdefault(x.station_code, []).append((x.observed_at, x.heat_index_c, x.alert))
    accepted = consumer.enrich_records(T.stream_records(spark, odd)).where("error is null")
    records = {(x.shard_id, x.sequence_number): x for x in accepted.select("shard_id", "sequence_number", "station_code", "published_at").collect()}
    found = Q.alert_current_conditions(spark, odd).collect()
    assert len(found) == len(records) and any(x.current_alert for x in found)
    for x in found:
        record = records[x.shard_id, x.sequence_number]
        past = [h for h in by_station.get(record.station_code, []) if h[0] <= record.published_at]
        assert (x.observed_at, x.current_index_c, x.current_alert) == max(past, default=(None, None, None), key=lambda h: h[0])
