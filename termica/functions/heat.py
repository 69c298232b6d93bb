"""Heat index and alert levels as Spark SQL expressions.

Two modes exist. ``compat`` reproduces the service's published answers,
including its humid-air term, which multiplies by ``87 * T`` where the
National Weather Service adjustment subtracts (``87 - T``), and its alert
bands, which leave gaps at 27.01-27.09, 32.01-32.09 and 41.01-41.09.
``corrected`` uses the published adjustment and contiguous bands; use it for
real warnings.

Functions ending in ``_sql`` return SQL text over the given column names;
the others wrap that text in a ``Column``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from termica.functions.numbers import round2_sql, to_celsius_sql, to_fahrenheit_sql

COMPAT = "compat"
CORRECTED = "corrected"
MODES = (COMPAT, CORRECTED)

# Alert labels, lowest to highest, as the service publishes them.
NORMAL = "NORMAL"
CAUTION = "CAUTELA"
EXTREME_CAUTION = "CAUTELA EXTREMA"
DANGER = "PERIGO"
EXTREME_DANGER = "PERIGO EXTREMO"
NO_LEVEL = "N/A"
ALERT_LEVELS = (NORMAL, CAUTION, EXTREME_CAUTION, DANGER, EXTREME_DANGER)
DANGER_LEVELS = (DANGER, EXTREME_DANGER)
HOT_LEVELS = (EXTREME_CAUTION, DANGER, EXTREME_DANGER)

# Rothfusz regression coefficients, in the order the terms are summed:
# 1, T, R, T*R, T^2, R^2, T^2*R, T*R^2, T^2*R^2.
ROTHFUSZ = (
    "-42.379D",
    "2.04901523D",
    "10.14333127D",
    "-0.22475541D",
    "-6.83783e-03D",
    "-5.481717e-02D",
    "1.22874e-03D",
    "8.5282e-04D",
    "-1.99e-06D",
)

# Regime names: which case of the formula decides a reading's value.
REGIME_NONE = "none"
REGIME_SIMPLE = "simple"
REGIME_DRY = "dry"
REGIME_HUMID = "humid"
REGIME_REGRESSION = "regression"


def _check_mode(mode: str) -> None:
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}, got {mode!r}")


def _q(name: str) -> str:
    return name if name.startswith("(") else f"`{name}`"


def simple_index_sql(t: str, r: str) -> str:
    """Steadman's simple estimate, S = 1.1 T - 10.3 + 0.047 R (degrees F)."""
    return f"(1.1D * {t} - 10.3D + 0.047D * {r})"


def rothfusz_sql(t: str, r: str) -> str:
    """The Rothfusz regression, terms added left to right."""
    c = ROTHFUSZ
    terms = [
        f"{c[1]} * {t}",
        f"{c[2]} * {r}",
        f"{c[3]} * {t} * {r}",
        f"{c[4]} * ({t} * {t})",
        f"{c[5]} * ({r} * {r})",
        f"{c[6]} * ({t} * {t}) * {r}",
        f"{c[7]} * {t} * ({r} * {r})",
        f"{c[8]} * ({t} * {t}) * ({r} * {r})",
    ]
    return "(" + " + ".join([c[0], *terms]) + ")"


def _dry_sql(t: str, r: str) -> str:
    return f"({t} >= 80.0D AND {t} <= 112.0D AND {r} <= 13.0D)"


def _humid_sql(t: str, r: str) -> str:
    return f"({t} >= 80.0D AND {t} <= 87.0D AND {r} > 85.0D)"


def regime_sql(mean_c: str, humidity: str) -> str:
    """Name of the case that decides the heat index of a reading."""
    t = to_fahrenheit_sql(_q(mean_c))
    r = _q(humidity)
    return (
        f"(CASE WHEN {_q(mean_c)} IS NULL OR {r} IS NULL THEN '{REGIME_NONE}' "
        f"WHEN {simple_index_sql(t, r)} < 80.0D THEN '{REGIME_SIMPLE}' "
        f"WHEN {_dry_sql(t, r)} THEN '{REGIME_DRY}' "
        f"WHEN {_humid_sql(t, r)} THEN '{REGIME_HUMID}' "
        f"ELSE '{REGIME_REGRESSION}' END)"
    )


def alert_level_sql(h: str, mode: str = COMPAT) -> str:
    """Alert label of a rounded heat index in degrees C.

    NaN and null give ``N/A`` before any comparison, since Spark orders NaN
    above every number.
    """
    _check_mode(mode)
    h = _q(h)
    head = f"CASE WHEN {h} IS NULL OR isnan({h}) THEN '{NO_LEVEL}' WHEN {h} <= 27.0D THEN '{NORMAL}' "
    if mode == COMPAT:
        body = (
            f"WHEN {h} >= 27.1D AND {h} <= 32.0D THEN '{CAUTION}' "
            f"WHEN {h} >= 32.1D AND {h} <= 41.0D THEN '{EXTREME_CAUTION}' "
            f"WHEN {h} >= 41.1D AND {h} <= 54.0D THEN '{DANGER}' "
            f"WHEN {h} > 54.0D THEN '{EXTREME_DANGER}' "
            f"ELSE '{NO_LEVEL}' END"
        )
    else:
        body = (
            f"WHEN {h} <= 32.0D THEN '{CAUTION}' "
            f"WHEN {h} <= 41.0D THEN '{EXTREME_CAUTION}' "
            f"WHEN {h} <= 54.0D THEN '{DANGER}' "
            f"ELSE '{EXTREME_DANGER}' END"
        )
    return "(" + head + body + ")"


def staged_heat_index(df, mean_c: str, humidity: str, out: str, modes: dict[str, str] | None = None):
    """Add the rounded heat index in stages: T and R, then S and P, then each mode's value.

    The formula uses T about twenty times and P in three branches. Computing
    them as their own columns keeps the generated code small, which matters
    for compile time. ``modes`` maps output column to mode; by default
    ``{out: "compat"}``.
    """
    modes = modes or {out: COMPAT}
    for mode in modes.values():
        _check_mode(mode)
    t, r = "`_hi_t`", "`_hi_r`"
    df = df.withColumns(
        {"_hi_t": F.expr(to_fahrenheit_sql(_q(mean_c))), "_hi_r": F.col(humidity)}
    )
    df = df.withColumns({"_hi_s": F.expr(simple_index_sql(t, r)), "_hi_p": F.expr(rothfusz_sql(t, r))})
    s, p = "`_hi_s`", "`_hi_p`"
    values = {}
    for column, mode in modes.items():
        humid_factor = f"(87.0D * {t})" if mode == COMPAT else f"(87.0D - {t})"
        f_value = (
            f"(CASE WHEN {t} IS NULL OR {r} IS NULL THEN CAST(NULL AS DOUBLE) "
            f"WHEN {s} < 80.0D THEN {s} "
            f"WHEN {_dry_sql(t, r)} THEN ({p} - (3.25D - 0.25D * {r}) * sqrt((17.0D - abs({t} - 95.0D)) / 17.0D)) "
            f"WHEN {_humid_sql(t, r)} THEN ({p} + 0.02D * ({r} - 85.0D) * {humid_factor}) "
            f"ELSE {p} END)"
        )
        values[column] = F.expr(round2_sql(to_celsius_sql(f_value)))
    return df.withColumns(values).drop("_hi_t", "_hi_r", "_hi_s", "_hi_p")


def regime(mean_c: str, humidity: str) -> Column:
    return F.expr(regime_sql(mean_c, humidity))


def alert_level(h: str, mode: str = COMPAT) -> Column:
    return F.expr(alert_level_sql(h, mode))
