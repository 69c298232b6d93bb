"""Strict JSON reading with built-in Spark functions.

Two parsers are combined because each keeps something the other loses:

* ``from_json`` into ``map<string,string>`` keeps object keys in text order
  and gives each value as text: a string's content, ``true``/``false`` as words
  and JSON null as SQL null. Numbers are quoted first, which keeps them as written.
* ``from_json`` into ``variant`` keeps each value's JSON type, which is needed
  to tell an object from a string and to write values back with their type.

For the typed parse the text becomes the first element of an array whose second
element is the text's own hash. Text after the first value (cut-off or glued
records) either breaks the array or keeps the hash from being read in second
place, so it makes the whole row invalid instead of being silently ignored.

An object may repeat a key; its last value counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Parser options: plain RFC 8259 JSON, nothing lenient.
STRICT_JSON = {
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowNumericLeadingZeros": "false",
    "allowUnquotedFieldNames": "false",
    "allowComments": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    "allowUnquotedControlChars": "false",
}

# The six fields of a daily summary that the heat jobs use: JSON key and the
# column that carries its text.
READING_FIELDS = (
    ("TEMP_MED", "temp_mean"),
    ("TEMP_MIN", "temp_min"),
    ("TEMP_MAX", "temp_max"),
    ("UMID_MED", "humidity"),
    ("DT_MEDICAO", "obs_date_text"),
    ("DC_NOME", "station_name"),
)
MEASURE_KEYS = ("TEMP_MED", "TEMP_MIN", "TEMP_MAX", "UMID_MED")

# The parser options above as a SQL map literal, for ``from_json`` in SQL text.
STRICT_JSON_SQL = "map(" + ", ".join(f"'{k}', '{v}'" for k, v in STRICT_JSON.items()) + ")"
READING_KEYS = tuple(k for k, _ in READING_FIELDS)
TEXT_COLUMNS = tuple(c for _, c in READING_FIELDS)


# A number that is an object's value, and all that stands before it since the last one: whole
# strings are stepped over, so digits inside them are left alone.
_STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
_BARE_NUMBER = rf'\G([^":]*+(?:(?:{_STRING}|:(?!\s*+[-0-9]))[^":]*+)*+:\s*+)(-?[0-9][-+.0-9eE]*+)'


def accept_repeated_keys(df: DataFrame) -> DataFrame:
    """``df``, after telling its session to read objects that repeat a key (the last value counts).

    Spark offers this only as a session setting, and by default rejects such objects.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return df


def wrapped_sql(text: str) -> str:
    """SQL for the typed parse of column ``text``: ``array<variant>`` of its value and its hash."""
    return f"from_json(concat('[', {text}, ',\"', md5({text}), '\"]'), 'array<variant>', {STRICT_JSON_SQL})"


def root_value_sql(wrapped: str, text: str) -> str:
    """SQL for the parsed value (a variant) of column ``text``; null iff it isn't one valid JSON value."""
    seal = f"try_variant_get(get({wrapped}, 1), '$', 'string')"
    return f"CASE WHEN size({wrapped}) = 2 AND {seal} = md5({text}) THEN get({wrapped}, 0) END"


def numbers_as_strings_sql(text: str) -> str:
    """SQL that quotes the numbers among object values, so that they are read as written (``1.50``, ``1e2``)."""
    return f"regexp_replace({text}, r'{_BARE_NUMBER}', '$1\"$2\"')"


def as_object(v: Column) -> Column:
    """``map<string,variant>`` of a variant that is a JSON object, else null."""
    return F.try_variant_get(v, "$", "map<string,variant>")


def as_array(v: Column) -> Column:
    """``array<variant>`` of a variant that is a JSON array, else null."""
    return F.try_variant_get(v, "$", "array<variant>")


def object_texts(text: Column) -> Column:
    """``map<string,string>`` of an object's values as text, keys in text order."""
    return F.from_json(text, "map<string,string>", STRICT_JSON)


def array_texts(text: str) -> Column:
    """``array<string>`` of the elements of the array in column ``text``, numbers in objects as written."""
    return F.from_json(F.expr(numbers_as_strings_sql(text)), "array<string>", STRICT_JSON)


def last_value_sql(texts: str, key: str) -> str:
    """SQL for the last value of ``key`` (an SQL expression) in a text map that may repeat it."""
    return f"get(reverse(map_values({texts})), CAST(array_position(reverse(map_keys({texts})), {key}) AS INT) - 1)"


def field_texts(texts: str) -> dict[str, Column]:
    """Column expressions for the six reading fields of the text map in column ``texts``."""
    return {col: F.expr(last_value_sql(texts, f"'{key}'")) for key, col in READING_FIELDS}


def staged(df, *steps: dict):
    """Add columns in successive projections.

    An expensive column (a parse) used several times by the next step is then
    computed once: Catalyst does not fold a projection into the next one when
    that would repeat a costly expression.
    """
    for step in steps:
        df = df.withColumns(step)
    return df
