"""Hourly exposure, forecast warnings, the heat map, retries and the weather service, on small made-up rows."""

import datetime as dt
import math
import tempfile

import pytest
from pyspark.sql import functions as F

from termica.plans import exposure, heat_map, redelivery
from termica.sources import weather_service
from termica.sources.tables import daily_fetches, station_catalog

HOURLY = "station_code string, observed_at timestamp, revision int, temp_c double, humidity_pct double"
FETCHES = (
    "fetch_id string, run_id string, station_code string, request_day date, fetched_at timestamp, "
    "http_status int, error string, body string"
)
FORECASTS = "station_code string, issued_day date, target_day date, temp_mean_c double, humidity_pct double"
CATALOG = "station_code string, station_type string, state string, latitude double, longitude double"
# 36 degrees at 60 % is danger, 20 degrees at 50 % is not.
HOT, MILD = (36.0, 60.0), (20.0, 50.0)


def day(n):
    return dt.date(2024, 1, n)


def utc(n, hour=12):
    return dt.datetime(2024, 1, n, hour, tzinfo=dt.timezone.utc)


def fetch(code, n, values, status=200, key="a"):
    body = f'[{{"TEMP_MED": "{values[0]}", "UMID_MED": "{values[1]}"}}]' if values else "[]"
    return (f"{code}{n}{key}", "r", code, day(n), utc(n + 1), status, None, body)


def test_exposure_counts_the_last_revision_in_local_months(spark):
    rows = [
        ("A", utc(5), 0, *MILD),
        ("A", utc(5), 1, *HOT),
        ("A", utc(5), 1, *HOT),
        ("A", utc(6), 0, *HOT),
        ("A", utc(6), 1, None, 60.0),
        ("A", utc(7), 0, float("nan"), 60.0),
        ("A", utc(1, 1), 0, *MILD),
    ]
    got = {r["month"]: r for r in exposure.station_heat_exposure(spark.createDataFrame(rows, HOURLY)).collect()}
    assert set(got) == {dt.date(2023, 12, 1), day(1)}
    january = got[day(1)]
    assert january["hours"] == 1 and january["extreme_danger_dh"] == 0
    assert january["caution_dh"] - january["danger_dh"] == pytest.approx(14.0)
    assert january["danger_dh"] > 0
    assert got[dt.date(2023, 12, 1)]["caution_dh"] == 0


def test_hours_fill_only_days_without_a_daily_index(spark):
    fetches = spark.createDataFrame([fetch("A", 5, MILD), fetch("A", 6, None), fetch("A", 7, None)], FETCHES)
    # Local hours 0 to 17 of days 5 and 6, and one hour less of day 7.
    hours = [("A", utc(n, 3 + h), 0, *HOT) for n, last in ((5, 18), (6, 18), (7, 17)) for h in range(last)]
    got = exposure.gap_filled_heat_alerts(fetches, spark.createDataFrame(hours, HOURLY)).orderBy("obs_day").collect()
    assert [(r["obs_day"], r["source"], r["hours"], r["temp_mean_c"]) for r in got] == [
        (day(5), "daily", None, 20.0),
        (day(6), "hourly", 18, 36.0),
    ]
    assert [r["alert"] for r in got] == ["NORMAL", "PERIGO"]


def test_forecast_warnings_and_skill(spark):
    fetches = spark.createDataFrame([fetch("A", n, HOT if n in (5, 6, 9) else MILD) for n in range(4, 10)], FETCHES)
    told = [
        ("A", day(2), day(5), *HOT),
        ("A", day(2), day(5), *HOT),
        ("A", day(3), day(5), *MILD),
        ("A", day(4), day(5), *HOT),
        ("A", day(3), day(4), *HOT),
        ("A", day(8), day(9), None, 60.0),
    ]
    forecasts = spark.createDataFrame(told, FORECASTS)
    catalog = spark.createDataFrame([("A", "T", " pe", -8.0, -35.0)], CATALOG)
    waves = exposure.state_alert_lead_time(catalog, fetches, forecasts).orderBy("start_day").collect()
    assert [tuple(r) for r in waves] == [("PE", day(5), day(6), 3, 2), ("PE", day(9), day(9), None, 0)]
    skill = exposure.forecast_danger_skill(fetches, forecasts).orderBy("days_ahead").collect()
    assert [tuple(r) for r in skill] == [
        (1, 1, 0, 1, 0, 1.0, 0.5),
        (2, 0, 1, 0, 0, 0.0, None),
        (3, 1, 0, 0, 0, 1.0, 0.0),
    ]


def test_cells_in_reach_equal_a_search_of_the_whole_grid(spark):
    places = {"A": (-8.05, -34.95), "B": (0.0, 179.9), "C": (89.2, 10.0), "D": (-60.0, -180.0)}
    positions = spark.createDataFrame([(c, *p) for c, p in places.items()], "station_code string, latitude double, longitude double")
    got = {(r[0], r[1], r[2]) for r in heat_map.cells_in_reach(positions, 2.0, 400.0).collect()}

    def km(a, b):
        (p, l), (q, m) = [(math.radians(x), math.radians(y)) for x, y in (a, b)]
        h = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin((m - l) / 2) ** 2
        return 2 * 6371.0 * math.asin(min(1.0, math.sqrt(h)))

    centres = [(lat + 1.0, lon + 1.0) for lat in range(-90, 90, 2) for lon in range(-180, 180, 2)]
    want = {(c, *centre) for c, place in places.items() for centre in centres if km(place, centre) <= 400.0}
    assert got == want
    assert {c for c, _, _ in got} == set(places)


def test_requests_are_sent_again_only_where_that_can_help(spark):
    answers = {
        "delivered": [200],
        "refused": [404, 200],
        "later": [500, None, 201],
        "never": [429, 503, None, 200],
        "silent": [],
    }
    requests = spark.createDataFrame(
        [(c, "s", c, "device", "{}") for c in [*answers, "later"]],
        "request_id string, shard_id string, sequence_number string, device_ref string, body string",
    )
    outcomes = spark.createDataFrame(
        [("s", c, n, status, 7) for c, all_ in answers.items() for n, status in enumerate(all_, 1)],
        "shard_id string, sequence_number string, send_no int, http_status int, latency_ms int",
    )
    folder = tempfile.mkdtemp(prefix="termica-test-sends-")
    send = redelivery.recorded_answers(outcomes)
    got = redelivery.deliver_with_retries(requests, send, f"{folder}/run").collect()
    assert {(r["request_id"], r["sends"], r["delivered"], r["last_status"], r["last_latency_ms"]) for r in got} == {
        ("delivered", 1, True, 200, 7),
        ("refused", 1, False, 404, 7),
        ("later", 3, True, 201, 7),
        ("never", 3, False, None, None),
        ("silent", 3, False, None, None),
    }
    assert len(got) == 5
    failed = spark.read.parquet(f"{folder}/run/failed_deliveries").collect()
    assert {(r["request_id"], r["body"]) for r in failed} == {("refused", "{}"), ("never", "{}"), ("silent", "{}")}


def test_service_is_asked_only_for_the_state_and_keeps_failures(spark, sf0001):
    catalog, fetches = station_catalog(spark, sf0001), daily_fetches(spark, sf0001)
    asked = []

    class Watched(weather_service.RecordedService):
        def daily_summaries(self, requests):
            asked.append({r[0] for r in requests.select("station_code").distinct().collect()})
            return super().daily_summaries(requests)

    got = weather_service.fetch_daily_summaries(Watched(catalog, fetches), "PE", day(10), day(12))
    entries = catalog.where("state = 'PE' AND station_type IN ('T', 'M')")
    assert asked == [{r[0] for r in entries.select("station_code").collect()}]
    assert got.count() == 3 * entries.count()
    assert got.where("outcome != 'usable' AND temp_mean IS NOT NULL").count() == 0
    assert got.where(F.col("http_status").isNull() & (F.col("outcome") != "fetch_failed")).count() == 0
    assert got.where("outcome = 'usable' AND temp_mean IS NOT NULL").count() > 0
