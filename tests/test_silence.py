"""Silent stations against a plain walk over each station's arrivals, however the rows are split and ordered."""

import random
from datetime import datetime, timedelta

import pytest
from termica.plans import consumer
from termica.sources import tables as T
from termica.streaming import jobs as SJ
from termica.streaming import silence


def by_hand(rows, max_hours):
    """``rows``: station, whether it was rejected, arrival."""
    latest, arrivals = max(t for _, _, t in rows), {}
    for station, error, at in rows:
        if error is None:
            arrivals.setdefault(station, []).append(at)
    found, long = set(), timedelta(hours=max_hours)
    for station, times in arrivals.items():
        times.sort()
        found |= {(station, a, b) for a, b in zip(times, times[1:]) if b - a > long}
        if latest - times[-1] > long:
            found.add((station, times[-1], None))
    return found


@pytest.mark.parametrize("seed", range(3))
def test_any_order_and_any_split_give_the_same_silences(spark, seed):
    r, start = random.Random(seed), datetime(1969, 12, 20)
    # Arrivals on whole hours, so that many pauses are exactly as long as allowed.
    rows = [(f"S{r.randrange(6)}", r.choice([None, None, "bad_json"]), start + timedelta(hours=r.randrange(700))) for _ in range(150)]
    rows += rows[:20]
    schema = "station_code string, error string, published_at timestamp"
    parts = []
    while rows[sum(map(len, parts)) :]:
        at = sum(map(len, parts))
        parts.append(rows[at : at + r.randint(1, 70)])
    spans = [silence.sent_spans(spark.createDataFrame(p, schema), 12) for p in parts]
    whole = spans[0]
    for more in spans[1:]:
        whole = whole.unionByName(more)
    assert {tuple(x) for x in silence.silences(whole, 12).collect()} == by_hand(rows, 12)


def test_stream_lists_the_silences_of_the_whole_table(spark, sf0001, tmp_path, monkeypatch):
    monkeypatch.setattr(SJ, "FILES_PER_BATCH", 2)
    records = T.read_table(spark, sf0001, T.STREAM_RECORDS).repartition(5)
    records.write.parquet(T.table_path(str(tmp_path), T.STREAM_RECORDS))
    enriched = consumer.enrich_records(T.stream_records(spark, sf0001))
    rows = [tuple(x) for x in enriched.select("station_code", "error", "published_at").collect()]
    found = [tuple(x) for x in SJ.stream_silent_stations(spark, str(tmp_path)).collect()]
    assert found and len(found) == len(set(found)) and set(found) == by_hand(rows, 60)
