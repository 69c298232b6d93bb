"""Telemetry delivery: one send per routed record, from the executors.

Requests are partitioned by device and kept in arrival order within each
device, then sent by ``mapInPandas`` so every task opens one connection and
returns one outcome row per request (delivered or failed, with attempts).
Delivery is at least once: a retried task may send a request again, and the
stable ``request_id`` lets the receiving side recognise the repeat.

Device credentials never enter a table: requests carry only ``device_ref``,
and a transport resolves it to an address at send time.
"""

from __future__ import annotations

import json
import os
import sys
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OUTCOME_SCHEMA = (
    "request_id STRING, device_ref STRING, station_code STRING, status STRING, "
    "attempts INT, detail STRING, sent_at TIMESTAMP"
)
DELIVERED = "delivered"
DELIVERY_FAILED = "delivery_failed"


class Transport:
    """Sends one body to one device; returns (ok, detail). Must be picklable."""

    def open(self, partition_id: int) -> None:
        """Called once per task before the first send."""

    def send(self, device_ref: str, request_id: str, body: str) -> tuple[bool, str]:
        raise NotImplementedError

    def close(self) -> None:
        """Called once per task after the last send."""


class FileOutbox(Transport):
    """Writes each task's requests as JSON lines under a shared folder.

    Stands in for the telemetry endpoint where none can be reached; a retried
    task rewrites its own file, so the outbox holds each task's sends once.
    """

    def __init__(self, folder: str):
        self.folder = folder[len("file:"):] if folder.startswith("file:") else folder
        self._fh = None
        self._path = None

    def open(self, partition_id: int) -> None:
        os.makedirs(self.folder, exist_ok=True)
        self._path = os.path.join(self.folder, f"part-{partition_id:05d}-{os.getpid()}-{time.time_ns()}.jsonl")
        self._fh = open(self._path + ".tmp", "w", encoding="utf-8")

    def send(self, device_ref: str, request_id: str, body: str) -> tuple[bool, str]:
        self._fh.write(json.dumps({"device_ref": device_ref, "request_id": request_id, "body": body}) + "\n")
        return True, "written"

    def close(self) -> None:
        if self._fh is not None:
            self._fh.close()
            os.replace(self._path + ".tmp", self._path)
            self._fh = None


class HttpTransport(Transport):
    """POSTs each body as JSON to ``url_for(device_ref)`` with a timeout and bounded retries.

    ``url_for`` resolves a device reference to its endpoint (for example
    ``https://<host>/api/v1/<token>/telemetry``) at send time, so tokens stay
    out of tables, plans and logs. Any status outside 2xx, a timeout or a
    connection error counts as a failed attempt.
    """

    def __init__(self, url_for: Callable[[str], str], timeout_s: float = 10.0, retries: int = 3, backoff_s: float = 0.5):
        self.url_for = url_for
        self.timeout_s = timeout_s
        self.retries = retries
        self.backoff_s = backoff_s

    def send(self, device_ref: str, request_id: str, body: str) -> tuple[bool, str]:
        data = body.encode("utf-8")
        last = ""
        for attempt in range(self.retries):
            req = urllib.request.Request(
                self.url_for(device_ref),
                data=data,
                method="POST",
                headers={"Content-Type": "application/json", "X-Request-Id": request_id},
            )
            try:
                with urllib.request.urlopen(req, timeout=self.timeout_s) as resp:
                    if 200 <= resp.status < 300:
                        return True, f"http {resp.status}"
                    last = f"http {resp.status}"
            except urllib.error.HTTPError as e:
                last = f"http {e.code}"
            except (urllib.error.URLError, TimeoutError, OSError) as e:
                last = type(e).__name__
            time.sleep(self.backoff_s * (2**attempt))
        return False, last


def deliver(requests: DataFrame, transport: Transport, max_attempts: int = 1) -> DataFrame:
    """Send every request and return one outcome row per request.

    ``requests`` needs ``request_id, device_ref, station_code, body`` and,
    for ordering, ``published_at``. Each device's requests go to one task in
    arrival order.
    """
    # Ship this module's transports with the task, so executors need not have
    # the package installed.
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    order = [c for c in ("published_at", "request_id") if c in requests.columns]
    ordered = (
        requests.select("request_id", "device_ref", "station_code", "body", *[c for c in order if c != "request_id"])
        .repartition("device_ref")
        .sortWithinPartitions("device_ref", *order)
    )

    def send_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import pyspark

        ctx = pyspark.TaskContext.get()
        transport.open(ctx.partitionId() if ctx else 0)
        try:
            for pdf in batches:
                rows = []
                for r in pdf.itertuples(index=False):
                    ok, detail, attempts = False, "", 0
                    while attempts < max_attempts and not ok:
                        attempts += 1
                        ok, detail = transport.send(r.device_ref, r.request_id, r.body)
                    rows.append(
                        {
                            "request_id": r.request_id,
                            "device_ref": r.device_ref,
                            "station_code": r.station_code,
                            "status": DELIVERED if ok else DELIVERY_FAILED,
                            "attempts": attempts,
                            "detail": detail,
                            "sent_at": pd.Timestamp.now(tz="UTC"),
                        }
                    )
                yield pd.DataFrame(rows, columns=["request_id", "device_ref", "station_code", "status", "attempts", "detail", "sent_at"])
        finally:
            transport.close()

    return ordered.mapInPandas(send_partition, OUTCOME_SCHEMA)


def failed_deliveries(outcomes: DataFrame) -> DataFrame:
    """Outcomes of requests that could not be delivered."""
    return outcomes.where(F.col("status") == F.lit(DELIVERY_FAILED))
