"""Telemetry as a stream's sink: each micro-batch is sent by the tasks and committed once.

A task sends its records and writes what came of them to a file in a folder that the
cluster shares. When all tasks of a batch are done, a small file for the batch names
theirs. Only named files count. A task that fails or a batch that is tried again may
send a request twice, with the same ``request_id``, but leaves one outcome for it.

Records go out from the tasks that read them, so a busy device is spread over several.
"""

from __future__ import annotations

import datetime as dt
import json
import sys
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceStreamArrowWriter, WriterCommitMessage
from pyspark.sql.streaming import StreamingQuery

from termica.sources import files, telemetry

RECORD_COLUMNS = ["request_id", "shard_id", "sequence_number", "station_code", "error", "device_ref", "body"]
SCHEMA = ", ".join(f"{c} string" for c in RECORD_COLUMNS) + ", status string, attempts int, detail string, sent_at timestamp"
ARROW_SCHEMA = pa.schema(
    [(c, pa.string()) for c in [*RECORD_COLUMNS, "status"]]
    + [("attempts", pa.int32()), ("detail", pa.string()), ("sent_at", pa.timestamp("us", "UTC"))]
)


class KeepOnly(telemetry.Transport):
    """Accepts every request without sending it; the outcomes hold the bodies. For runs without an endpoint."""

    def send(self, device_ref: str, request_id: str, body: str) -> tuple[bool, str]:
        return True, "kept"


@dataclass
class _Written(WriterCommitMessage):
    file: str


class _Writer(DataSourceStreamArrowWriter):
    def __init__(self, transport: telemetry.Transport, folder: str, max_attempts: int) -> None:
        self.transport, self.folder, self.max_attempts = transport, folder, max_attempts

    def _outcome(self, record: dict) -> dict:
        if record["error"] is not None:
            return record
        ok, detail, attempts = False, "", 0
        while attempts < self.max_attempts and not ok:
            attempts += 1
            ok, detail = self.transport.send(record["device_ref"], record["request_id"], record["body"])
        status = telemetry.DELIVERED if ok else telemetry.DELIVERY_FAILED
        return record | {"status": status, "attempts": attempts, "detail": detail, "sent_at": dt.datetime.now(dt.timezone.utc)}

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WriterCommitMessage:
        store, path = files.open_store(f"{self.folder}/outcomes")
        name = f"{uuid.uuid4().hex}.parquet"
        self.transport.open(TaskContext.get().partitionId())
        try:
            # Spark's readers pass over names with an underscore, so they never meet an unfinished file.
            with store.open_output_stream(f"{path}/_{name}") as out, pq.ParquetWriter(out, ARROW_SCHEMA) as log:
                for batch in iterator:
                    outcomes = [self._outcome(record) for record in batch.to_pylist()]
                    log.write_table(pa.Table.from_pylist(outcomes, ARROW_SCHEMA))
        finally:
            self.transport.close()
        store.move(f"{path}/_{name}", f"{path}/{name}")
        return _Written(name)

    def commit(self, messages: list[WriterCommitMessage | None], batchId: int) -> None:
        store, path = files.open_store(f"{self.folder}/commits")
        written = {"files": [m.file for m in messages if m is not None]}
        files.replace_file(store, f"{path}/{batchId}.json", json.dumps(written).encode())

    def abort(self, messages: list[WriterCommitMessage | None], batchId: int) -> None:
        """Nothing to undo: files that no commit names don't count."""


def start_telemetry(
    rows: DataFrame, transport: telemetry.Transport, folder: str, checkpoint: str, trigger: dict, max_attempts: int = 1
) -> StreamingQuery:
    """Send a stream of routed records (``error`` null where one can be sent); read what came of them with :func:`outcomes`."""
    # Ship this code with the tasks, so that executors need not have the package installed.
    for module in (files, telemetry, sys.modules[__name__]):
        cloudpickle.register_pickle_by_value(module)

    class Telemetry(DataSource):
        @classmethod
        def name(cls) -> str:
            return "telemetry"

        def streamWriter(self, schema, overwrite: bool) -> DataSourceStreamArrowWriter:
            return _Writer(transport, folder, max_attempts)

    rows.sparkSession.dataSource.register(Telemetry)
    store, path = files.open_store(folder)
    for part in ("outcomes", "commits"):
        store.create_dir(f"{path}/{part}", recursive=True)
    writer = rows.select(*RECORD_COLUMNS).writeStream.format("telemetry").option("checkpointLocation", checkpoint)
    return writer.trigger(**trigger).start()


def outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """One row for each record of the committed batches; ``status`` is null for those that can't be sent."""
    commits = spark.read.schema("files array<string>").option("pathGlobFilter", "*.json").json(f"{folder}/commits")
    sent = spark.read.schema(SCHEMA).parquet(f"{folder}/outcomes").select("*", F.col("_metadata.file_name").alias("_file"))
    return sent.join(commits.select(F.explode("files").alias("_file")), "_file", "left_semi").drop("_file")
