"""Producer-side operators: station lists, daily-summary answers and the
choice of one reading per station and day.

A daily-summary answer is *usable* when the request answered 200 and its body
is a JSON array whose first element is an object. Of several usable answers
for one station-day (retries, later backfill runs) the one that arrived last
counts, ties going to the larger ``fetch_id``. That choice is a ``max_by``
aggregate, which Spark pre-aggregates on the map side, so a station that is
fetched very often does not pile up in one task.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termica.functions import json as J
from termica.operators.fence import fence

SAO_PAULO = "America/Sao_Paulo"

USABLE = "usable"
FETCH_FAILED = "fetch_failed"
BAD_BODY = "bad_body"
NO_READING = "no_reading"
NOT_FETCHED = "not_fetched"


# ---------------------------------------------------------------- stations


def filter_stations_by_state(catalog: DataFrame, state: str = "PE") -> DataFrame:
    """Catalog entries whose state equals ``state`` exactly (case and spaces count)."""
    return catalog.where(F.col("state") == F.lit(state))


def station_catalog_scan(catalog: DataFrame, station_type: str) -> DataFrame:
    """One of the two station lists: ``T`` (automatic) or ``M`` (conventional)."""
    if station_type not in ("T", "M"):
        raise ValueError(f"station_type must be 'T' or 'M', got {station_type!r}")
    return catalog.where(F.col("station_type") == F.lit(station_type))


def union_station_catalogs(*catalogs: DataFrame) -> DataFrame:
    """Concatenate station lists, keeping stations listed in several of them."""
    if not catalogs:
        raise ValueError("at least one catalog is needed")
    out = catalogs[0]
    for other in catalogs[1:]:
        out = out.unionByName(other)
    return out


# ---------------------------------------------------------------- days


def as_of_literal(as_of: str | _dt.datetime) -> Column:
    """A UTC instant as a ``TIMESTAMP_NTZ`` literal, independent of the session time zone."""
    if isinstance(as_of, _dt.datetime):
        if as_of.tzinfo is not None:
            as_of = as_of.astimezone(_dt.timezone.utc).replace(tzinfo=None)
        as_of = as_of.isoformat(sep=" ")
    text = str(as_of).strip().replace("T", " ")
    if text.endswith("Z"):
        text = text[:-1]
    return F.lit(text).cast("timestamp_ntz")


def previous_day(as_of: str | _dt.datetime, tz: str = SAO_PAULO) -> Column:
    """The local calendar day before ``as_of`` (a UTC instant) in time zone ``tz``."""
    local = F.convert_timezone(F.lit("UTC"), F.lit(tz), as_of_literal(as_of))
    return F.date_sub(F.to_date(local), 1)


def local_date(ts: Column, tz: str = SAO_PAULO) -> Column:
    """Calendar date of an instant (``TIMESTAMP``) in time zone ``tz``."""
    return F.to_date(F.convert_timezone(None, F.lit(tz), ts))


def select_previous_day(fetches: DataFrame, as_of, tz: str = SAO_PAULO) -> DataFrame:
    """Requests for the day before ``as_of`` in local time, whatever their arrival time."""
    return fetches.where(F.col("request_day") == previous_day(as_of, tz))


# ---------------------------------------------------------------- answers


def with_fetch_outcome(
    fetches: DataFrame, body: str = "body", status: str = "http_status", keep_first: bool = False
) -> DataFrame:
    """Add ``outcome``: usable, fetch_failed, bad_body or no_reading for each request.

    With ``keep_first`` the parsed first element is kept as ``_e0``
    (``map<string,variant>``) for :func:`with_first_element`.
    """
    arr = F.col("_arr")
    outcome = (
        F.when(F.col(status).isNull() | (F.col(status) != F.lit(200)), F.lit(FETCH_FAILED))
        .when(F.col(body).isNull() | arr.isNull(), F.lit(BAD_BODY))
        .when(F.col("_e0").isNull(), F.lit(NO_READING))
        .otherwise(F.lit(USABLE))
    )
    out = J.staged(
        J.accept_repeated_keys(fetches),
        {"_w": F.when(F.col(status) == F.lit(200), F.expr(J.wrapped_sql(body)))},
        {"_arr": J.as_array(F.expr(J.root_value_sql("_w", body)))},
        {"_e0": J.as_object(F.get(arr, 0))},
        {"outcome": outcome},
    ).drop("_w", "_arr")
    return out if keep_first else out.drop("_e0")


def split_failed_fetches(fetches: DataFrame) -> DataFrame:
    """Every request with its ``outcome``; ``outcome == 'usable'`` gives a reading."""
    return with_fetch_outcome(fetches)


def with_first_element(usable: DataFrame, body: str = "body", with_types: bool = False) -> DataFrame:
    """Add the six field texts of element 0 of each usable answer.

    With ``with_types`` (which needs ``_e0`` from
    ``with_fetch_outcome(..., keep_first=True)``) also add ``quoted``: which
    of the six were JSON strings. A text is null for a JSON null or an absent
    key, so texts and ``quoted`` are enough to write every value back with
    its JSON type.
    """
    first = {"_texts": J.object_texts(F.get(J.array_texts(body), 0))}
    if with_types:
        first["quoted"] = F.array(
            *[F.startswith(F.to_json(F.try_element_at(F.col("_e0"), F.lit(k))), F.lit('"')) for k in J.READING_KEYS]
        )
    out = J.staged(usable, first, J.field_texts("_texts")).drop("_texts")
    return out.drop("_e0") if "_e0" in out.columns else out


def first_reading_per_station(fetches: DataFrame, with_types: bool = False) -> DataFrame:
    """One raw reading per (station_code, obs_day): element 0 of the latest usable answer.

    Columns: station_code, obs_day, fetch_id, fetched_at and the six field
    texts (temp_mean, temp_min, temp_max, humidity, obs_date_text,
    station_name); with ``with_types`` also ``quoted``, which fields were
    JSON strings, for re-encoding.
    """
    answers = fetches.select("station_code", "request_day", "fetch_id", "fetched_at", "http_status", "body")
    # Behind the fence, the filter can't move the parse below a join that drops answers first.
    outcomes = fence(with_fetch_outcome(answers, keep_first=with_types), answers.columns)
    usable = outcomes.where(F.col("outcome") == F.lit(USABLE))
    extracted = with_first_element(usable, with_types=with_types)
    payload = ["fetch_id", "fetched_at", *J.TEXT_COLUMNS] + (["quoted"] if with_types else [])
    chosen = extracted.groupBy("station_code", "request_day").agg(
        F.max_by(F.struct(*payload), F.struct("fetched_at", "fetch_id")).alias("r")
    )
    return chosen.select(
        "station_code",
        F.col("request_day").alias("obs_day"),
        *[F.col(f"r.{c}").alias(c) for c in payload],
    )


def daily_readings_scan(fetches: DataFrame) -> DataFrame:
    """Every element of every answer that is a JSON array, with its position.

    Elements that are not objects keep their row with ``is_object`` false and
    null fields.
    """
    parsed = J.staged(
        J.accept_repeated_keys(fetches)
        .where(F.col("http_status") == F.lit(200))
        .select("fetch_id", "station_code", "request_day", "body"),
        {"_w": F.expr(J.wrapped_sql("body"))},
        {"_arr": J.as_array(F.expr(J.root_value_sql("_w", "body")))},
    ).where(F.col("_arr").isNotNull())
    elements = parsed.select(
        "fetch_id",
        "station_code",
        "request_day",
        F.arrays_zip(
            F.transform("_arr", lambda v: J.as_object(v).isNotNull()).alias("is_object"),
            J.array_texts("body").alias("text"),
        ).alias("elements"),
    )
    exploded = elements.select(
        "fetch_id", "station_code", "request_day", F.posexplode("elements").alias("pos", "e")
    )
    texts = J.staged(
        exploded.select(
            "fetch_id",
            F.col("pos").cast("int").alias("pos"),
            "station_code",
            "request_day",
            F.col("e.is_object").alias("is_object"),
            F.col("e.text").alias("_text"),
        ),
        {"_texts": F.when(F.col("is_object"), J.object_texts(F.col("_text")))},
    )
    return texts.select(
        "fetch_id", "pos", "station_code", "request_day", "is_object",
        *[expr.alias(name) for name, expr in J.field_texts("_texts").items()],
    )


def project_readings(scanned: DataFrame) -> DataFrame:
    """Object elements of :func:`daily_readings_scan`, reduced to the six fields."""
    return scanned.where(F.col("is_object")).select("fetch_id", "pos", *J.TEXT_COLUMNS)


def join_station_readings(catalog: DataFrame, readings: DataFrame) -> DataFrame:
    """Inner pairing of catalog entries with readings on exactly equal station codes.

    A station listed twice pairs twice; the catalog side is broadcast when it
    is small enough (see :func:`termica.operators.sizing.broadcast_if_small`).
    """
    from termica.operators.sizing import broadcast_if_small

    return readings.join(broadcast_if_small(catalog), "station_code", "inner")


# Reference SQL (DuckDB) for the catalog and day filters, used by the tests to
# check the jobs with a second engine over the same tables.
STATE_ENTRIES_SQL = """
SELECT * FROM station_catalog WHERE state = 'PE'
"""

AUTOMATIC_LIST_SQL = """
SELECT * FROM station_catalog WHERE station_type = 'T'
"""

BOTH_LISTS_SQL = """
SELECT * FROM station_catalog WHERE station_type = 'T'
UNION ALL
SELECT * FROM station_catalog WHERE station_type = 'M'
"""

PREVIOUS_DAY_REQUESTS_SQL = """
SELECT * FROM daily_fetches
WHERE request_day = CAST(timezone('America/Sao_Paulo', TIMESTAMPTZ '2024-01-16 12:00:00+00') AS DATE) - 1
"""
