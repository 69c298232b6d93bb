"""Station-keyed JSON records: decoding stream text, writing envelopes back.

A record's text is ``{"<station code>": {"TEMP_MED": ..., ...}}``. Decoding
takes the first key in text order as the station and drops later top-level
keys. Errors are values, not exceptions: ``bad_json`` (not valid JSON),
``bad_envelope`` (not an object, empty, or the first value is not an object)
and ``missing_field`` (a measure key is absent; null is present).

Encoding goes through ``map<string,variant>`` so every field keeps its JSON
type (a string stays a string, a number a number).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termica.functions import json as J

BAD_JSON = "bad_json"
BAD_ENVELOPE = "bad_envelope"
MISSING_FIELD = "missing_field"
BAD_NUMBER = "bad_number"
UNKNOWN_STATION = "unknown_station"
ERRORS = (BAD_JSON, BAD_ENVELOPE, MISSING_FIELD, BAD_NUMBER, UNKNOWN_STATION)

NA = "N/A"
_NA_VARIANT = "parse_json('\"N/A\"')"

RECORD_KEY = ("shard_id", "sequence_number")


def decode_envelopes(records: DataFrame) -> DataFrame:
    """Every record with its station, error and, for good records, the six field texts.

    Texts follow the reading rules: a string's content unchanged, a number
    as written, ``true``/``false`` as words, JSON null as null.
    ``extra_keys`` lists the station object's other keys in text order, and
    ``station_fields`` holds the station object as ``map<string,variant>``
    for re-encoding. Each parse is its own projection so it runs once per row.
    """
    opts = J.STRICT_JSON_SQL
    present = ", ".join(f"map_contains_key(_inner, '{k}')" for k in J.MEASURE_KEYS)
    six = ", ".join(f"'{k}'" for k in J.READING_KEYS)
    plain = J.numbers_as_strings_sql("data")
    decoded = J.staged(
        J.accept_repeated_keys(records),
        {"_w": F.expr(J.wrapped_sql("data"))},
        {"_root": F.expr(J.root_value_sql("_w", "data"))},
        {"_valid": F.expr("_root IS NOT NULL"), "_top": F.expr("try_variant_get(_root, '$', 'map<string,variant>')")},
        {"_top_texts": F.expr(f"CASE WHEN _top IS NOT NULL THEN from_json({plain}, 'map<string,string>', {opts}) END")},
        {"station_code": F.expr("get(map_keys(_top_texts), 0)")},
        {"_inner": F.expr("try_variant_get(try_element_at(_top, station_code), '$', 'map<string,variant>')")},
        {
            "error": F.expr(
                f"CASE WHEN NOT _valid THEN '{BAD_JSON}' "
                f"WHEN _top IS NULL OR station_code IS NULL OR _inner IS NULL THEN '{BAD_ENVELOPE}' "
                f"WHEN array_contains(array({present}), false) THEN '{MISSING_FIELD}' END"
            )
        },
        {
            "_texts": F.expr(
                f"CASE WHEN error IS NULL THEN from_json({J.last_value_sql('_top_texts', 'station_code')}, 'map<string,string>', {opts}) END"
            )
        },
        {
            **J.field_texts("_texts"),
            "extra_keys": F.expr(f"array_distinct(filter(map_keys(_texts), k -> NOT k IN ({six})))"),
            "station_fields": F.expr("CASE WHEN error IS NULL THEN _inner END"),
        },
    )
    return decoded.drop("_w", "_root", "_valid", "_top", "_top_texts", "_inner", "_texts")


def fill_missing_markers(decoded: DataFrame) -> DataFrame:
    """Good records with every null field replaced by ``N/A`` and the count replaced."""
    good = decoded.where(F.col("error").isNull())
    nulls = sum((F.col(c).isNull().cast("int") for c in J.TEXT_COLUMNS), F.lit(0))
    return good.withColumns(
        {"null_fields": nulls.cast("int"), **{c: F.coalesce(F.col(c), F.lit(NA)) for c in J.TEXT_COLUMNS}}
    )


def enriched_fields_sql(fields: str = "station_fields") -> str:
    """SQL for the enriched station object as ``map<string,variant>``.

    Existing HI and HI_ALERTA are dropped, TEMP_MED becomes the filled mean
    when it was imputed, JSON nulls become ``N/A``, then HI (a number, or
    ``N/A`` when there is no index) and HI_ALERTA are added.
    """
    kept = f"map_filter({fields}, (k, v) -> k NOT IN ('HI', 'HI_ALERTA'))"
    replaced = (
        f"transform_values({kept}, (k, v) -> CASE "
        f"WHEN k = 'TEMP_MED' AND imputed THEN CAST(temp_mean_c AS VARIANT) "
        f"WHEN is_variant_null(v) THEN {_NA_VARIANT} ELSE v END)"
    )
    hi = f"CASE WHEN heat_index_c IS NULL THEN {_NA_VARIANT} ELSE CAST(heat_index_c AS VARIANT) END"
    return f"map_concat({replaced}, map('HI', {hi}, 'HI_ALERTA', CAST(alert AS VARIANT)))"


def json_string(text: Column) -> Column:
    """``text`` as a JSON string literal, quotes and escapes included."""
    return F.regexp_extract(F.to_json(F.array(text)), r"^\[(.*)\]$", 1)


def encode_envelopes(readings: DataFrame) -> DataFrame:
    """Add ``data``: the station-keyed record the producer publishes for a reading.

    The value holds exactly the six fields with their original JSON values:
    strings are quoted, numbers and booleans keep the text the parser read
    (``76.0`` stays ``76.0``), and an absent field is written as null.
    Decoding the record gives back the reading's six field texts. Needs the
    six text columns and ``quoted`` (see ``first_reading_per_station``).
    """
    def token(i: int, column: str) -> Column:
        text = F.col(column)
        return (
            F.when(text.isNull(), F.lit("null"))
            .when(F.get(F.col("quoted"), i), json_string(text))
            .otherwise(text)
        )

    fields = []
    for i, (key, column) in enumerate(J.READING_FIELDS):
        fields += [F.lit(("," if i else "") + f'"{key}":'), token(i, column)]
    data = F.concat(F.lit("{"), json_string(F.col("station_code")), F.lit(":{"), *fields, F.lit("}}"))
    return readings.withColumn("data", data)
