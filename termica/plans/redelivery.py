"""Telemetry delivery that sends again where that can help.

Each turn sends all outstanding requests at once through a transport that the
caller supplies and writes the answers before anything reads them, so reading
them again never sends again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Takes requests with their ``send_no``; returns them with ``http_status`` and ``latency_ms``, null if unanswered.
Send = Callable[[DataFrame], DataFrame]

ACCEPTED = "coalesce(http_status BETWEEN 200 AND 299, false)"
WORTH_ANOTHER = "(http_status IS NULL OR http_status = 429 OR http_status >= 500)"


def recorded_answers(outcomes: DataFrame) -> Send:
    """A transport that answers each send as ``outcomes`` recorded it, for replaying a past delivery."""
    keys = ["shard_id", "sequence_number", "send_no"]
    answers = outcomes.select(*keys, "http_status", "latency_ms").dropDuplicates(keys)
    return lambda requests: requests.join(answers, keys, "left")


def deliver_with_retries(requests: DataFrame, send: Send, folder: str, max_sends: int = 3) -> DataFrame:
    """One row per request with the number of sends and the last answer.

    Requests that share a ``request_id`` are one. No answer, 429 and 500 or
    above are sent again, up to ``max_sends`` sends in all. Answers go to
    ``folder/sends``, and requests that were never delivered, with their body,
    to ``folder/failed_deliveries``.
    """
    if max_sends < 1:
        raise ValueError("max_sends must be at least 1")
    spark, columns = requests.sparkSession, requests.columns
    waiting = requests.dropDuplicates(["request_id"])
    for n in range(1, max_sends + 1):
        turn = f"{folder}/sends/turn={n}"
        send(waiting.withColumn("send_no", F.lit(n))).write.parquet(turn)
        waiting = spark.read.parquet(turn).where(WORTH_ANOTHER).select(*columns)
    # All but the last send of a request were worth another, so what is left is one row per request.
    last = spark.read.parquet(f"{folder}/sends").where(f"send_no = {max_sends} OR NOT {WORTH_ANOTHER}")
    last = last.withColumn("delivered", F.expr(ACCEPTED))
    last.where("NOT delivered").select(*columns, "send_no", "http_status").write.parquet(f"{folder}/failed_deliveries")
    return last.select(
        "request_id",
        "device_ref",
        F.col("send_no").alias("sends"),
        "delivered",
        F.col("http_status").alias("last_status"),
        F.when(F.col("http_status").isNotNull(), F.col("latency_ms")).alias("last_latency_ms"),
    )
