"""Filters reach the scans, and stations of other states are dropped before their answers are parsed."""

import re

from termica import queries as Q


def plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def physical(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_a_day_filter_on_alerts_reaches_the_scan(spark, sf0001):
    df = Q.classify_heat_alerts(spark, sf0001).where("obs_day = DATE'2024-01-15'")
    assert re.search(r"PushedFilters: \[[^\]]*EqualTo\(request_day,2024-01-15\)", physical(df))


def test_an_alert_filter_keeps_the_plan_small(spark, sf0001):
    df = Q.classify_heat_alerts(spark, sf0001)
    assert len(plan(df.where("alert = 'PERIGO'"))) < 2 * len(plan(df))


def test_other_states_are_dropped_before_parsing(spark, sf0001):
    text = plan(Q.heat_alert_backfill(spark, sf0001))  # from the result down to the scans
    assert text.rindex("from_json") < text.index("LeftSemi")
