"""Edge cases of JSON reading. All bodies and records here are made up for the tests."""

import pytest
from pyspark.sql import functions as F

from termica.operators import envelopes as E
from termica.operators import ingest

FIELDS = '"TEMP_MED":%s,"TEMP_MIN":null,"TEMP_MAX":"a: 7","UMID_MED":-3E+2'

RECORDS = {
    "number as written": ('{"A":{%s}}' % (FIELDS % "1.50"), None, "1.50"),
    "exponent": ('{"A":{%s}}' % (FIELDS % " 1e2 "), None, "1e2"),
    "quoted digits": ('{"A:1":{"x\\\\":"\\":5",%s}}' % (FIELDS % '"\\": 2"'), None, '": 2'),
    "text after a stray bracket": ('{"A":{%s}}] junk' % (FIELDS % "1"), "bad_json", None),
    "second value": ('{"A":{%s}},{}' % (FIELDS % "1"), "bad_json", None),
    "leading zero": ('{"A":{%s}}' % (FIELDS % "01"), "bad_json", None),
    "no text": ("", "bad_json", None),
    "null": (None, "bad_json", None),
    "repeated field": ('{"A":{"TEMP_MED":9,%s}}' % (FIELDS % "1.0"), None, "1.0"),
    "repeated station": ('{"A":{"TEMP_MED":9},"A":{%s}}' % (FIELDS % "4"), None, "4"),
    "list": ("[1.0]", "bad_envelope", None),
}


def test_records_are_read_strictly_and_numbers_as_written(spark):
    rows = [(k, v[0]) for k, v in RECORDS.items()]
    got = E.decode_envelopes(spark.createDataFrame(rows, "name string, data string")).collect()
    assert {r["name"]: (r["error"], r["temp_mean"]) for r in got} == {k: v[1:] for k, v in RECORDS.items()}
    good = [r for r in got if r["error"] is None]
    assert {(r["temp_min"], r["temp_max"], r["humidity"]) for r in good} == {(None, "a: 7", "-3E+2")}


@pytest.mark.parametrize(
    "body, outcome, text",
    [
        ('[{"TEMP_MED":1.50}]', "usable", "1.50"),
        ('[{"TEMP_MED":1,"TEMP_MED":1e2}]', "usable", "1e2"),
        ('[{"TEMP_MED":1}]] x', "bad_body", None),
        ('[{"TEMP_MED":1}', "bad_body", None),
        ("[]", "no_reading", None),
    ],
)
def test_answers_are_read_strictly_and_numbers_as_written(spark, body, outcome, text):
    fetches = spark.createDataFrame([(1, "A", 200, body)], "fetch_id long, station_code string, http_status int, body string")
    fetches = fetches.withColumns({"request_day": F.lit("2024-01-15").cast("date"), "fetched_at": F.current_timestamp()})
    assert ingest.split_failed_fetches(fetches).first()["outcome"] == outcome
    first = ingest.first_reading_per_station(fetches).first()
    assert (first and first["temp_mean"]) == text
    scanned = ingest.daily_readings_scan(fetches).first()
    assert (scanned and scanned["temp_mean"]) == text
