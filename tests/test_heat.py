"""Fixed vectors for the heat index, alert bands, rounding and the previous day."""

import pytest
from pyspark.sql import functions as F

from termica.functions import heat as H
from termica.functions.numbers import round2
from termica.operators import ingest
from termica.operators.measures import with_both_modes

# mean, min, max, humidity, regime, compat index, compat alert, corrected index, corrected alert
VECTORS = [
    ("20.0", None, None, "50", "simple", 19.36, "NORMAL", 19.36, "NORMAL"),
    ("0", None, None, "0", "simple", -3.94, "NORMAL", -3.94, "NORMAL"),
    ("30.0", None, None, "50", "regression", 31.05, "CAUTELA", 31.05, "CAUTELA"),
    ("32.0", None, None, "70", "regression", 40.41, "CAUTELA EXTREMA", 40.41, "CAUTELA EXTREMA"),
    ("37.9", None, None, "64.8", "regression", 58.04, "PERIGO EXTREMO", 58.04, "PERIGO EXTREMO"),
    ("35.0", None, None, "10", "dry", 31.92, "CAUTELA", 31.92, "CAUTELA"),
    ("35.0", None, None, "13", "dry", 32.45, "CAUTELA EXTREMA", 32.45, "CAUTELA EXTREMA"),
    ("28.0", None, None, "85", "regression", 32.90, "CAUTELA EXTREMA", 32.90, "CAUTELA EXTREMA"),
    ("28.0", None, None, "90", "humid", 432.01, "PERIGO EXTREMO", 34.00, "CAUTELA EXTREMA"),
    ("27.0", None, None, "85.1", "humid", 38.03, "CAUTELA EXTREMA", 30.24, "CAUTELA"),
    ("26.5", None, None, "95", "regression", 29.71, "CAUTELA", 29.71, "CAUTELA"),
    ("31.0", None, None, "90", "regression", 44.68, "PERIGO", 44.68, "PERIGO"),
    ("26.9", None, None, "45", "regression", 27.04, "N/A", 27.04, "CAUTELA"),
    ("28.3", None, None, "75", "regression", 32.03, "N/A", 32.03, "CAUTELA EXTREMA"),
    ("31.6", None, None, "75", "regression", 41.02, "N/A", 41.02, "PERIGO"),
    (None, "22.1", "31.4", "70", "regression", 28.44, "CAUTELA", 28.44, "CAUTELA"),
    (None, "20.00", "30.25", "70", "simple", 25.52, "NORMAL", 25.52, "NORMAL"),
    (None, "2.675", "2.675", "70", "simple", 0.82, "NORMAL", 0.82, "NORMAL"),
    (None, None, "31.4", "70", "none", None, "N/A", None, "N/A"),
    ("25.0", None, None, None, "none", None, "N/A", None, "N/A"),
]


def _readings(spark, rows):
    return spark.createDataFrame(
        [(i, *r[:4]) for i, r in enumerate(rows)],
        "id int, temp_mean string, temp_min string, temp_max string, humidity string",
    )


def test_vectors_both_modes(spark):
    df = with_both_modes(_readings(spark, VECTORS))
    df = df.withColumn("regime", H.regime("temp_mean_c", "humidity_pct"))
    got = {r.id: r for r in df.collect()}
    for i, v in enumerate(VECTORS):
        r = got[i]
        assert r.regime == v[4], (v, r)
        assert r.compat_c == v[5] and r.compat_alert == v[6], (v, r)
        assert r.corrected_c == v[7] and r.corrected_alert == v[8], (v, r)


def test_imputed_means(spark):
    df = with_both_modes(_readings(spark, VECTORS[15:18]))
    means = [r.temp_mean_c for r in df.orderBy("id").collect()]
    assert means == [26.75, 25.12, 2.67]


@pytest.mark.parametrize(
    "h,alert",
    [
        (27.00, "NORMAL"),
        (27.10, "CAUTELA"),
        (32.00, "CAUTELA"),
        (32.10, "CAUTELA EXTREMA"),
        (41.00, "CAUTELA EXTREMA"),
        (41.10, "PERIGO"),
        (54.00, "PERIGO"),
        (54.01, "PERIGO EXTREMO"),
        (27.01, "N/A"),
        (27.09, "N/A"),
        (32.01, "N/A"),
        (32.09, "N/A"),
        (41.01, "N/A"),
        (41.09, "N/A"),
        (float("nan"), "N/A"),
        (None, "N/A"),
    ],
)
def test_compat_alert_edges(spark, h, alert):
    df = spark.createDataFrame([(h,)], "h double")
    assert df.select(H.alert_level("h", H.COMPAT).alias("a")).first().a == alert


def test_corrected_bands_have_no_gaps(spark):
    df = spark.createDataFrame([(27.04,), (41.02,), (float("nan"),)], "h double")
    got = [r.a for r in df.select(H.alert_level("h", H.CORRECTED).alias("a")).collect()]
    assert got == ["CAUTELA", "PERIGO", "N/A"]


def test_round2_follows_binary_value(spark):
    # 2.675 is stored just below the tie and 25.125 is an exact tie (to even).
    df = spark.createDataFrame([(2.675,), (25.125,), (-0.001,), (1e20,)], "x double")
    got = [r.y for r in df.select(round2(F.col("x")).alias("y")).collect()]
    assert got == [2.67, 25.12, 0.0, 1e20]
    assert str(got[2]) == "0.0"


@pytest.mark.parametrize(
    "as_of,day",
    [
        ("2024-01-16 02:59:59", "2024-01-14"),
        ("2024-01-16 03:00:00", "2024-01-15"),
        ("2018-01-16 02:30:00", "2018-01-15"),
    ],
)
def test_previous_day_in_sao_paulo(spark, as_of, day):
    got = spark.range(1).select(ingest.previous_day(as_of).cast("string").alias("d")).first().d
    assert got == day


def test_previous_day_ignores_session_time_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        got = spark.range(1).select(ingest.previous_day("2024-01-16 03:00:00").cast("string").alias("d")).first().d
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert got == "2024-01-15"
