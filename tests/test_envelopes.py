"""Decoding, enrichment and re-encoding of station-keyed records.

The records below are made up for the tests; the station codes and values
only exercise the rules.
"""

import json

from pyspark.sql import functions as F

from termica.operators import envelopes as E
from termica.operators import ingest
from termica.plans import consumer

FULL = {"TEMP_MED": "25.1", "TEMP_MIN": "20.0", "TEMP_MAX": "30.0", "UMID_MED": "60", "DT_MEDICAO": "2024-01-15", "DC_NOME": "X"}


def rec(data, seq):
    return ("shardId-000000000001", str(seq), "1", data, None)


def records(spark, texts):
    rows = [rec(t, i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "shard_id string, sequence_number string, partition_key string, data string, published_at timestamp")


def by_seq(df):
    return {int(r.sequence_number): r for r in df.collect()}


def test_decode_errors(spark):
    texts = [
        "not json",
        '{"A001": {"TEMP_MED": 1}',  # cut off
        "{}",
        "[]",
        '{"A001": null}',
        '{"A001": 5}',
        json.dumps(json.dumps({"A001": FULL})),  # whole record encoded again as a string
        '{"A001": {"TEMP_MED": null, "TEMP_MIN": 1, "TEMP_MAX": 2}}',
        "{'A001': {}}",
        '{"A001": {"TEMP_MED": NaN, "TEMP_MIN": 1, "TEMP_MAX": 2, "UMID_MED": 3}}',
        '{"A001": {"TEMP_MED": 1, "TEMP_MIN": 1, "TEMP_MAX": 2, "UMID_MED": 3}} trailing',
    ]
    got = by_seq(E.decode_envelopes(records(spark, texts)))
    expected = ["bad_json", "bad_json", "bad_envelope", "bad_envelope", "bad_envelope", "bad_envelope",
                "bad_envelope", "missing_field", "bad_json", "bad_json", "bad_json"]
    assert [got[i].error for i in range(len(texts))] == expected
    assert got[4].station_code == "A001" and got[2].station_code is None
    assert all(got[i].temp_mean is None for i in range(len(texts)))


def test_decode_first_key_texts_and_extra_keys(spark):
    inner = '{"TEMP_MED": 27.0, "TEMP_MIN": " 20.5 ", "TEMP_MAX": true, "UMID_MED": null, "CHUVA": 1.5, "HI": 3, "DC_NOME": "SÃO JOSÉ  "}'
    texts = ['{"Z009": ' + inner + ', "A001": {"TEMP_MED": 1}}', '{"a001": ' + inner + "}"]
    got = by_seq(E.decode_envelopes(records(spark, texts)))
    r = got[0]
    assert r.error is None and r.station_code == "Z009"
    assert (r.temp_mean, r.temp_min, r.temp_max, r.humidity) == ("27.0", " 20.5 ", "true", None)
    assert r.station_name == "SÃO JOSÉ  " and r.obs_date_text is None
    assert r.extra_keys == ["CHUVA", "HI"]
    assert got[1].station_code == "a001"


def test_fill_missing_markers(spark):
    texts = ['{"A001": {"TEMP_MED": null, "TEMP_MIN": "N/A", "TEMP_MAX": 3, "UMID_MED": null}}']
    r = E.fill_missing_markers(E.decode_envelopes(records(spark, texts))).first()
    assert (r.temp_mean, r.temp_min, r.temp_max, r.humidity, r.obs_date_text, r.station_name) == (
        "N/A", "N/A", "3", "N/A", "N/A", "N/A")
    assert r.null_fields == 4


def test_enrich_example_record(spark):
    data = '{"A001": {"TEMP_MED": null, "TEMP_MIN": "22.1", "TEMP_MAX": "31.4", "UMID_MED": "70", "DT_MEDICAO": "2024-01-15", "DC_NOME": null}}'
    r = consumer.enrich_records(records(spark, [data])).first()
    assert r.error is None and r.imputed and r.temp_mean_c == 26.75
    assert r.heat_index_c == 28.44 and r.alert == "CAUTELA"
    assert json.loads(r.enriched) == {
        "A001": {"TEMP_MED": 26.75, "TEMP_MIN": "22.1", "TEMP_MAX": "31.4", "UMID_MED": "70",
                 "DT_MEDICAO": "2024-01-15", "DC_NOME": "N/A", "HI": 28.44, "HI_ALERTA": "CAUTELA"}
    }
    assert json.loads(r.body) == [json.loads(r.enriched)["A001"]]


def test_enrich_bad_numbers_and_passes(spark):
    base = dict(FULL)
    cases = [
        dict(base, TEMP_MED="25,1"),  # junk mean beside humidity
        dict(base, UMID_MED="-"),  # junk humidity beside mean
        dict(base, TEMP_MED=None, TEMP_MIN="31.2°"),  # junk extreme blocks imputation
        dict(base, TEMP_MED="N/A", UMID_MED=None),  # junk mean, no humidity: passes
        dict(base, TEMP_MIN="", TEMP_MED="25"),  # junk minimum, valid mean: passes
        dict(base, TEMP_MED="NaN"),
        dict(base, HI="old", HI_ALERTA="old"),  # existing outputs are replaced
    ]
    texts = [json.dumps({"A001": c}) for c in cases]
    got = by_seq(consumer.enrich_records(records(spark, texts)))
    assert [got[i].error for i in range(len(cases))] == ["bad_number", "bad_number", "bad_number", None, None, "bad_number", None]
    assert got[3].heat_index_c is None and got[3].alert == "N/A"
    assert json.loads(got[3].enriched)["A001"]["HI"] == "N/A"
    assert got[4].heat_index_c is not None
    six = json.loads(got[6].enriched)["A001"]
    assert six["HI"] == got[6].heat_index_c and six["HI_ALERTA"] == got[6].alert
    assert all(got[i].enriched is None for i in (0, 1, 2, 5))


def test_encode_round_trip(spark, sf0001):
    from termica.sources import tables as T

    readings = ingest.first_reading_per_station(T.daily_fetches(spark, sf0001), with_types=True)
    encoded = E.encode_envelopes(readings).select("station_code", "obs_day", "data", *E.J.TEXT_COLUMNS)
    rows = encoded.withColumns({"shard_id": F.lit("s"), "sequence_number": F.monotonically_increasing_id().cast("string"),
                                "partition_key": F.lit("1"), "published_at": F.current_timestamp()})
    decoded = E.decode_envelopes(rows.drop(*E.J.TEXT_COLUMNS)).select("sequence_number", "station_code", "error", *E.J.TEXT_COLUMNS)
    joined = rows.select("sequence_number", F.col("station_code").alias("s0"), *[F.col(c).alias(c + "0") for c in E.J.TEXT_COLUMNS]).join(decoded, "sequence_number")
    bad = joined.where(
        F.col("error").isNotNull() | (F.col("s0") != F.col("station_code"))
        | F.array_contains(F.array(*[~F.col(c).eqNullSafe(F.col(c + "0")) for c in E.J.TEXT_COLUMNS]), True)
    )
    assert readings.count() > 0 and bad.count() == 0
    for r in encoded.limit(20).collect():
        obj = json.loads(r.data)
        assert list(obj) == [r.station_code] and sorted(obj[r.station_code]) == sorted(E.J.READING_KEYS)


def test_accepted_plus_rejected_is_input(spark, odd):
    from termica.sources import tables as T

    recs = T.stream_records(spark, odd)
    rows = consumer.stream_to_telemetry(recs, T.device_registry(spark, odd))
    assert rows.count() == recs.count()
    counts = {r.error: r.records for r in consumer.reject_counts_by_error(rows).collect()}
    assert sum(counts.values()) == recs.count()
    assert set(counts) <= {"ok", *E.ERRORS}
