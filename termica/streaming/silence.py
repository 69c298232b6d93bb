"""Stations that stop sending, from a stream whose rows may come late, twice or in any order.

Time is cut into steps as long as the longest pause that is no silence. Records of
a station in one step can't have a silence between them, so the first and last of
them say all that is needed. Each micro-batch writes these spans to a change log:
a busy station adds one row for each step it sent in, not one for each record.

Reading the log joins the spans of all batches. Silences are the long gaps between a
station's spans, so one that is still open is listed too, and one that a late record
breaks up is listed in its new parts or not at all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termica.streaming.pipelines import write_batch

MICROSECONDS = 3_600_000_000
SPAN_SCHEMA = "station_code string, step bigint, sent_from timestamp, sent_until timestamp"


def _longest_pause(max_hours: float) -> Column:
    return F.lit(round(max_hours * MICROSECONDS))


def sent_spans(enriched: DataFrame, max_hours: float) -> DataFrame:
    """First and last arrival for each station and step of time; rejected records count under a null station."""
    station = F.when(F.col("error").isNull(), F.col("station_code")).alias("station_code")
    # Division of whole numbers rounds towards zero, which would make the step around 1970 twice as long.
    micros = F.unix_micros("published_at")
    step = ((micros - F.pmod(micros, _longest_pause(max_hours))) / _longest_pause(max_hours)).cast("bigint").alias("step")
    return (
        enriched.where("published_at is not null")
        .groupBy(station, step)
        .agg(F.min("published_at").alias("sent_from"), F.max("published_at").alias("sent_until"))
    )


def span_handler(folder: str, max_hours: float):
    """``foreachBatch`` handler over enriched rows: add the batch's spans to the log in ``folder``."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(sent_spans(batch, max_hours), folder, batch_id)

    return handle


def silences(spans: DataFrame, max_hours: float) -> DataFrame:
    """``station_code, silent_from, silent_until`` for each pause of more than ``max_hours``, given the spans of all batches.

    ``silent_until`` is null for a silence that lasts until the latest arrival of any
    record. The time before a station's first record is no silence.
    """
    latest = spans.agg(F.max("sent_until")).first()[0]
    whole = spans.where("station_code is not null").groupBy("station_code", "step")
    whole = whole.agg(F.min("sent_from").alias("sent_from"), F.max("sent_until").alias("silent_from"))
    again = F.lead("sent_from").over(Window.partitionBy("station_code").orderBy("step"))
    pauses = whole.withColumn("silent_until", again)
    end = F.coalesce("silent_until", F.lit(latest).cast("timestamp"))
    long = F.unix_micros(end) - F.unix_micros("silent_from") > _longest_pause(max_hours)
    return pauses.where(long).select("station_code", "silent_from", "silent_until")
