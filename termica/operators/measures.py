"""Reading measures as numbers, filling the mean, and the heat index per reading.

Inputs are tables with the four measure texts ``temp_mean``, ``temp_min``,
``temp_max`` and ``humidity``, as produced by
:func:`termica.operators.ingest.first_reading_per_station` or by decoding
stream records. All steps are narrow column expressions: no shuffle and no
Python evaluation.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termica.functions import heat as H
from termica.functions.numbers import numeric_text_value, round2_sql, to_fahrenheit
from termica.operators.fence import fence

MEASURES = (
    ("TEMP_MED", "temp_mean", "temp_mean_c"),
    ("TEMP_MIN", "temp_min", "temp_min_c"),
    ("TEMP_MAX", "temp_max", "temp_max_c"),
    ("UMID_MED", "humidity", "humidity_pct"),
)


def coerce_measures(readings: DataFrame) -> DataFrame:
    """Add ``temp_mean_c``, ``temp_min_c``, ``temp_max_c``, ``humidity_pct`` and ``bad_fields``.

    A value is a number when it was a JSON number or a trimmed numeric
    string with a finite value; anything else present is junk and reads as
    null, with its field name listed in ``bad_fields``.
    """
    parsed = readings.withColumns({num: numeric_text_value(text) for _, text, num in MEASURES})
    finite = parsed.withColumns(
        {num: F.expr(f"CASE WHEN abs(`{num}`) != double('infinity') THEN `{num}` END") for _, _, num in MEASURES}
    )
    flagged = ", ".join(
        f"CASE WHEN `{text}` IS NOT NULL AND `{num}` IS NULL THEN '{key}' END" for key, text, num in MEASURES
    )
    return finite.withColumn("bad_fields", F.expr(f"filter(array({flagged}), x -> x IS NOT NULL)"))


def impute_mean_temperature(coerced: DataFrame) -> DataFrame:
    """Fill a null or absent mean with the rounded midpoint of two numeric extremes.

    Adds ``imputed`` and ``imputable_failed``; ``temp_mean_c`` becomes the
    mean the heat index uses. A junk mean is never imputed.
    """
    can = "(temp_mean IS NULL AND temp_min_c IS NOT NULL AND temp_max_c IS NOT NULL)"
    midpoint = round2_sql("(temp_max_c + temp_min_c) / 2.0D")
    return coerced.withColumns(
        {
            "temp_mean_c": F.expr(f"CASE WHEN {can} THEN {midpoint} ELSE temp_mean_c END"),
            "imputed": F.expr(can),
            "imputable_failed": F.expr(f"temp_mean IS NULL AND NOT {can}"),
        }
    )


def convert_temperatures(df: DataFrame) -> DataFrame:
    """Add the mean, minimum and maximum in degrees Fahrenheit."""
    return df.withColumns(
        {
            "temp_mean_f": to_fahrenheit(F.col("temp_mean_c")),
            "temp_min_f": to_fahrenheit(F.col("temp_min_c")),
            "temp_max_f": to_fahrenheit(F.col("temp_max_c")),
        }
    )


def compute_heat_index(df: DataFrame, mode: str = H.COMPAT, name: str = "heat_index_c") -> DataFrame:
    """Add the rounded heat index in degrees C from ``temp_mean_c`` and ``humidity_pct``."""
    return H.staged_heat_index(df, "temp_mean_c", "humidity_pct", name, {name: mode})


def classify_heat_alerts(
    df: DataFrame, mode: str = H.COMPAT, index: str = "heat_index_c", name: str = "alert"
) -> DataFrame:
    """Add the alert label of the rounded index."""
    return df.withColumn(name, H.alert_level(index, mode))


def heat_regime(df: DataFrame) -> DataFrame:
    """Add ``regime``: which case of the formula decides the index."""
    return df.withColumn("regime", H.regime("temp_mean_c", "humidity_pct"))


def measured(readings: DataFrame, outside: Collection[str] | None = None) -> DataFrame:
    """Coerced and imputed measures behind a fence, ready for the formula.

    ``outside`` names the columns left outside the fence: by default those of ``readings``.
    """
    outside = readings.columns if outside is None else outside
    return fence(impute_mean_temperature(coerce_measures(readings)), outside)


def with_heat(readings: DataFrame, mode: str = H.COMPAT) -> DataFrame:
    """Coerce, impute, then add ``heat_index_c`` and ``alert``; junk counts as missing."""
    df = fence(compute_heat_index(measured(readings), mode), readings.columns)
    return fence(classify_heat_alerts(df, mode), readings.columns)


def with_both_modes(readings: DataFrame) -> DataFrame:
    """Heat index and alert in both modes: compat_c, corrected_c, compat_alert, corrected_alert."""
    df = measured(readings)
    df = fence(H.staged_heat_index(df, "temp_mean_c", "humidity_pct", "compat_c", {"compat_c": H.COMPAT, "corrected_c": H.CORRECTED}), readings.columns)
    df = classify_heat_alerts(df, H.COMPAT, "compat_c", "compat_alert")
    return fence(classify_heat_alerts(df, H.CORRECTED, "corrected_c", "corrected_alert"), readings.columns)
