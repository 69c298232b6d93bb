"""Heat clusters against a brute-force union-find, report invariants and plan shapes."""

import math
import random
from collections import defaultdict

from pyspark.sql import functions as F

from termica import queries as Q
from termica.plans import learned


def brute_components(nodes, radius_km):
    by_day = defaultdict(list)
    for day, code, lat, lon in nodes:
        by_day[day].append((code, lat, lon))
    out = {}
    for day, pts in by_day.items():
        parent = {c: c for c, _, _ in pts}

        def find(x):
            while parent[x] != x:
                parent[x] = parent[parent[x]]
                x = parent[x]
            return x

        for i, (a, la, lo) in enumerate(pts):
            for b, lb, lob in pts[i + 1:]:
                p1, p2 = math.radians(la), math.radians(lb)
                h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lob - lo) / 2) ** 2
                if 2 * 6371.0 * math.asin(min(1.0, math.sqrt(h))) <= radius_km:
                    parent[find(a)] = find(b)
        groups = defaultdict(list)
        for c, _, _ in pts:
            groups[find(c)].append(c)
        for members in groups.values():
            for c in members:
                out[(day, c)] = (min(members), len(members))
    return out


def test_report_invariants(spark, sf001):
    readings = Q.first_reading_per_station(spark, sf001).count()
    imp = Q.imputation_summary(spark, sf001).collect()
    assert sum(r.readings for r in imp) == readings
    assert all(r.imputed + r.not_imputable == r.mean_missing for r in imp)
    regimes = {r.regime: r.readings for r in Q.heat_index_regimes(spark, sf001).collect()}
    by_state = Q.regime_counts_by_state(spark, sf001).groupBy("regime").agg(F.sum("readings").alias("n")).collect()
    assert {r.regime: r.n for r in by_state} == regimes
    outcomes = Q.fetch_failure_summary(spark, sf001).collect()
    assert all(r.usable + r.fetch_failed + r.bad_body + r.no_reading == r.fetches for r in outcomes)
    top = Q.hottest_station_days_top_k(spark, sf001).collect()
    assert all(1 <= r.rank <= 10 for r in top)
    diffs = Q.compat_corrected_differences(spark, sf001).collect()
    assert all(r.difference_c != 0 or r.compat_alert != r.corrected_alert for r in diffs)


def test_forecast_has_held_out_accuracy(spark, sf001):
    forecast = Q.next_day_alert_forecast(spark, sf001)
    acc = learned.forecast_accuracy(forecast).first()
    assert acc.rows > 0 and acc.rmse is not None and acc.alert_accuracy is not None


def test_anomaly_flags_catch_implausible_humidity(spark, sf001):
    flagged = Q.reading_anomaly_flags(spark, sf001)
    bad = flagged.where((F.col("humidity_pct") > 100) | (F.col("humidity_pct") < 0))
    assert bad.where(~F.col("is_anomaly")).count() == 0


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_daily_report_plan(spark, sf001):
    plan = plan_text(Q.daily_heat_alerts(spark, sf001))
    assert "BroadcastHashJoin" in plan
    assert "PushedFilters: [IsNotNull(request_day), EqualTo(request_day," in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_alert_filter_keeps_plan_small(spark, sf001):
    base = Q.classify_heat_alerts(spark, sf001)
    filtered = base.where(F.col("alert") == "PERIGO")
    assert len(plan_text(filtered)) < 3 * len(plan_text(base))


def test_enrichment_is_narrow(spark, sf001):
    plan = plan_text(Q.enrich_records(spark, sf001))
    assert "Exchange hashpartitioning" not in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_alert_escalations_are_transitions_of_two_levels(spark, sf001):
    rank = {"NORMAL": 0, "CAUTELA": 1, "CAUTELA EXTREMA": 2, "PERIGO": 3, "PERIGO EXTREMO": 4}
    transitions = Q.alert_transitions(spark, sf001).collect()
    expected = {
        (t.station_code, t.obs_day)
        for t in transitions
        if t.alert in rank and t.prev_alert in rank and rank[t.alert] - rank[t.prev_alert] >= 2
    }
    got = Q.alert_escalations(spark, sf001).collect()
    assert {(r.station_code, r.obs_day) for r in got} == expected
    assert all(r.levels >= 2 for r in got)


def test_delivery_summary_counts_every_request(spark, sf0001):
    summary = Q.delivery_summary_by_device(spark, sf0001).collect()
    requests = Q.build_telemetry_requests(spark, sf0001).count()
    assert sum(r.requests for r in summary) == requests
    assert all(r.delivered + r.failed == r.requests for r in summary)


def test_forecast_parses_the_answers_once(spark, sf001):
    forecast = Q.next_day_alert_forecast(spark, sf001)
    assert forecast.inputFiles() == [] and forecast.count() > 0


def test_modes_agree_outside_the_humid_case(spark, sf001):
    from termica.functions import heat as H
    from termica.operators import ingest
    from termica.operators.measures import with_both_modes
    from termica.sources import tables as T

    df = with_both_modes(ingest.first_reading_per_station(T.daily_fetches(spark, sf001)))
    df = df.withColumn("regime", H.regime("temp_mean_c", "humidity_pct"))
    outside = df.where(F.col("regime") != "humid")
    assert outside.where(~F.col("compat_c").eqNullSafe(F.col("corrected_c"))).count() == 0
    assert df.where(F.col("regime") == "humid").where(F.col("compat_c") == F.col("corrected_c")).count() == 0


def test_results_do_not_depend_on_partitioning(spark, sf001):
    from collections import Counter

    from termica.plans import consumer
    from termica.sources import tables as T

    records = T.stream_records(spark, sf001)
    cols = ["shard_id", "sequence_number", "station_code", "error", "heat_index_c", "alert", "enriched"]
    bags = [
        Counter(tuple(r) for r in consumer.enrich_records(records.repartition(n)).select(*cols).collect())
        for n in (1, 3, 11)
    ]
    assert bags[0] == bags[1] == bags[2]


def test_lookups_are_broadcast_joins(spark, sf001):
    assert "BroadcastHashJoin" in plan_text(Q.join_station_readings(spark, sf001))
    assert "BroadcastHashJoin" in plan_text(Q.route_to_devices(spark, sf001))
