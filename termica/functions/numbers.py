"""Number handling shared by every heat job: rounding, unit conversion and
the strict reading of measure texts.

Each function exists twice: ``*_sql`` builds Spark SQL text over column
names or sub-expressions, and the plain name wraps that text in one
``Column``. Building the text first keeps large formulas to a single parse
instead of hundreds of expression-building calls, and everything stays inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A measure text is numeric when, after trimming white space, it is an
# optional sign, digits with an optional point (or a point and digits) and an
# optional exponent.
NUMBER_PATTERN = r"^\s*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)\s*$"


def _sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def round2_sql(x: str) -> str:
    """Round a double to two decimals the way two-decimal printf does.

    ``format_number`` with a pattern rounds the exact binary value half to
    even, which is what formatting with ``%.2f`` and parsing back gives.
    Spark's ``round`` and ``bround`` round the decimal text instead and
    disagree on thousands of values. ``try_cast`` turns the infinity sign
    into null, and adding 0.0 folds ``-0.00`` into ``0.0``.
    """
    return f"(try_cast(format_number({x}, '0.00') AS DOUBLE) + 0.0D)"


def to_fahrenheit_sql(c: str) -> str:
    """Celsius to Fahrenheit, evaluated as c * 9 / 5 + 32."""
    return f"(({c}) * 9.0D / 5.0D + 32.0D)"


def to_celsius_sql(f: str) -> str:
    """Fahrenheit to Celsius, evaluated as (f - 32) * 5 / 9."""
    return f"((({f}) - 32.0D) * 5.0D / 9.0D)"


def numeric_value_sql(text: str) -> str:
    """The finite double a measure text stands for, or null."""
    body = f"regexp_extract({text}, {_sql_string(NUMBER_PATTERN)}, 1)"
    value = f"try_cast(nullif({body}, '') AS DOUBLE)"
    return (
        f"(CASE WHEN isnan({value}) OR abs({value}) = double('infinity') THEN NULL "
        f"ELSE {value} END)"
    )


def is_junk_sql(text: str) -> str:
    """True when a measure text is present but is not a finite number."""
    return f"({text} IS NOT NULL AND {numeric_value_sql(text)} IS NULL)"


def round2(x: Column) -> Column:
    """:func:`round2_sql` for a column."""
    return F.call_function("format_number", x, F.lit("0.00")).try_cast("double") + F.lit(0.0)


def to_fahrenheit(c: Column) -> Column:
    return c * F.lit(9.0) / F.lit(5.0) + F.lit(32.0)


def numeric_text_value(text: str) -> Column:
    """The double of a numeric text, before the finiteness check (``1e999`` gives infinity)."""
    return F.expr(f"try_cast(nullif(regexp_extract(`{text}`, {_sql_string(NUMBER_PATTERN)}, 1), '') AS DOUBLE)")
