"""Asking the weather service for its station lists and daily summaries.

The service is reached through an object that the caller supplies, so the same
job runs against the live service or against answers landed earlier. Stations
are chosen before any summary is asked for.
"""

from __future__ import annotations

import datetime as dt
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termica.functions.json import TEXT_COLUMNS
from termica.operators import ingest

AUTOMATIC, CONVENTIONAL = "T", "M"


class WeatherService(Protocol):
    """What the job needs of the service."""

    def stations(self, station_type: str) -> DataFrame:
        """One of the service's station lists."""

    def daily_summaries(self, requests: DataFrame) -> DataFrame:
        """Each request with ``http_status`` and ``body``, both null where no answer came in time."""


class RecordedService:
    """The service as its landed answers show it: the first answer to each station and day."""

    def __init__(self, catalog: DataFrame, fetches: DataFrame):
        self.catalog, self.fetches = catalog, fetches

    def stations(self, station_type: str) -> DataFrame:
        return self.catalog.where(F.col("station_type") == station_type)

    def daily_summaries(self, requests: DataFrame) -> DataFrame:
        keys = ["station_code", "request_day"]
        asked = self.fetches.join(requests.select(*keys).distinct(), keys, "left_semi")
        first = asked.groupBy(*keys).agg(
            F.min_by(F.struct("http_status", "body"), F.struct("fetched_at", "fetch_id")).alias("_answer")
        )
        return requests.join(first, keys, "left").select(*requests.columns, "_answer.http_status", "_answer.body")


def fetch_daily_summaries(service: WeatherService, state: str, first_day: dt.date | None, last_day: dt.date | None) -> DataFrame:
    """One row per request, for each listed station of ``state`` and each day from first to last.

    A failed or unanswered request keeps its row, with ``outcome`` saying why it gives no reading.
    Without a first or last day nothing is asked.
    """
    listed = ingest.union_station_catalogs(service.stations(AUTOMATIC), service.stations(CONVENTIONAL))
    days = F.sequence(F.lit(first_day).cast("date"), F.lit(last_day).cast("date"))
    requests = listed.where(F.col("state") == state).select(
        "station_code", "station_type", F.explode(days).alias("request_day")
    )
    answers = ingest.with_fetch_outcome(service.daily_summaries(requests))
    usable = F.when(F.col("outcome") == ingest.USABLE, F.col("body"))
    read = ingest.with_first_element(answers.withColumn("body", usable))
    return read.select("station_code", "station_type", "request_day", "http_status", "outcome", *TEXT_COLUMNS)
