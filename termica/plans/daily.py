"""The daily state heat-alert report and its backfill over every day.

The report answers the service's end-to-end question: yesterday's heat index
and alert for each listed station of one state. The day filter is a constant
after folding, so it reaches the Parquet scan of ``daily_fetches`` before the
per-station choice of a reading. Answers of other states' stations are dropped
before any is parsed; the state's catalog entries are a small broadcast side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from termica.functions.heat import COMPAT
from termica.operators import ingest
from termica.operators.measures import with_heat
from termica.operators.sizing import broadcast_if_small

REPORT_COLUMNS = (
    "station_code",
    "station_type",
    "station_name",
    "obs_day",
    "temp_mean_c",
    "humidity_pct",
    "heat_index_c",
    "alert",
)


def daily_heat_alerts(
    catalog: DataFrame,
    fetches: DataFrame,
    as_of,
    state: str = "PE",
    mode: str = COMPAT,
    tz: str = ingest.SAO_PAULO,
) -> DataFrame:
    """One row per catalog entry of ``state`` with a reading for the day before ``as_of``.

    An entry listed in both lists gives two rows; a station without a
    reading gives none. ``station_name`` is the reading's own name field.
    """
    entries = broadcast_if_small(ingest.filter_stations_by_state(catalog, state).select("station_code", "station_type"))
    day_fetches = ingest.select_previous_day(fetches, as_of, tz).join(entries, "station_code", "left_semi")
    readings = with_heat(ingest.first_reading_per_station(day_fetches), mode)
    joined = readings.join(entries, "station_code", "inner")
    return joined.select(*REPORT_COLUMNS)


def heat_alert_backfill(
    catalog: DataFrame, fetches: DataFrame, state: str = "PE", mode: str = COMPAT
) -> DataFrame:
    """The report for every day at once: one row per listed station of ``state`` and day.

    A station listed twice still gives one row per day (a semi join).
    """
    entries = broadcast_if_small(ingest.filter_stations_by_state(catalog, state).select("station_code"))
    listed = fetches.join(entries, "station_code", "left_semi")
    return with_heat(ingest.first_reading_per_station(listed), mode).select(
        "station_code",
        "obs_day",
        "station_name",
        "temp_mean_c",
        "humidity_pct",
        "heat_index_c",
        "alert",
    )
