"""Record streams that keep a position for each shard, finer than whole files.

A stream service hands out records by shard and position. :func:`record_stream`
reads one as a Spark stream: a micro-batch takes a bounded number of records from
each shard, tasks read ranges of positions, and the checkpoint holds how far each
shard has been read. The service is an object that the caller supplies;
:class:`ParquetShards` replays a landed table, with each of its files as a shard.

Spark doesn't tell a source where a restarted stream stands when it asks for the next
end, so the source saves the ends that it hands out. If one was handed out but not
used before a stop, the next batch is longer by it: nothing is lost or read twice,
since what is read always begins where the checkpoint says.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Iterator
from typing import Protocol

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from termica.sources import files
from termica.sources.tables import RECORD_COLUMNS, RECORD_SCHEMA

#: Records that one task reads.
TASK_RECORDS = 100_000
SAVED = "handed_out.json"
ARROW_SCHEMA = pa.schema(
    [(c, pa.timestamp("us", "UTC") if c == "published_at" else pa.string()) for c in RECORD_COLUMNS]
)


class Shards(Protocol):
    """A stream service. Positions of a shard count from 0, and a record keeps its position."""

    def ends(self) -> dict[str, int]:
        """The position after the last record of each shard."""

    def read(self, shard: str, first: int, end: int) -> Iterator[pa.RecordBatch]:
        """The records of a shard from position ``first`` up to, not including, ``end``."""


class ParquetShards:
    """A landed record table. Files may be added while it is read, but not changed.

    The position names every file, so this suits tables of up to some thousand files; larger
    ones are better streamed file by file.
    """

    def __init__(self, path: str) -> None:
        self.path = path
        self.rows: dict[str, int] = {}

    def ends(self) -> dict[str, int]:
        store, path = files.open_store(self.path)
        found = store.get_file_info(path)
        if found.type == fs.FileType.Directory:
            inside = store.get_file_info(fs.FileSelector(path, recursive=True))
            names = [f.path for f in inside if f.type == fs.FileType.File and not self._hidden(f.path[len(path) :])]
        else:
            names = [path]
        for name in names:
            if name not in self.rows:
                with store.open_input_file(name) as f:
                    self.rows[name] = pq.read_metadata(f).num_rows
        return {name: self.rows[name] for name in names}

    @staticmethod
    def _hidden(name: str) -> bool:
        return any(part.startswith(("_", ".")) for part in name.split("/"))

    def read(self, shard: str, first: int, end: int) -> Iterator[pa.RecordBatch]:
        store, _ = files.open_store(self.path)
        with store.open_input_file(shard) as f:
            table, at = pq.ParquetFile(f), 0
            for group in range(table.num_row_groups):
                rows = table.metadata.row_group(group).num_rows
                if at + rows <= first or at >= end:
                    at += rows
                    continue
                for batch in table.iter_batches(row_groups=[group], columns=list(RECORD_COLUMNS)):
                    low, high = max(first - at, 0), min(end - at, len(batch))
                    if low < high:
                        yield batch.slice(low, high - low)
                    at += len(batch)


class _Range(InputPartition):
    def __init__(self, shard: str, first: int, end: int) -> None:
        self.shard, self.first, self.end = shard, first, end


class _Reader(DataSourceStreamReader):
    def __init__(self, shards: Shards, folder: str, most: int | None, from_latest: bool) -> None:
        self.shards, self.folder, self.most, self.from_latest = shards, folder, most, from_latest
        self.saved: dict[str, dict[str, int]] | None = None

    def _positions(self) -> dict[str, dict[str, int]]:
        """Where the stream began and the end handed out last; chosen and saved on the first start."""
        if self.saved is None:
            store, path = files.open_store(self.folder)
            if store.get_file_info(f"{path}/{SAVED}").type == fs.FileType.NotFound:
                start = self.shards.ends() if self.from_latest else {}
                self._save(start, start)
            else:
                with store.open_input_stream(f"{path}/{SAVED}") as f:
                    self.saved = json.loads(f.read())
        return self.saved

    def _save(self, start: dict[str, int], end: dict[str, int]) -> None:
        store, path = files.open_store(self.folder)
        files.replace_file(store, f"{path}/{SAVED}", json.dumps({"start": start, "end": end}).encode())
        self.saved = {"start": start, "end": end}

    def initialOffset(self) -> dict:
        # Spark may ask for the first end before it asks for the start.
        return self._positions()["start"]

    def latestOffset(self) -> dict:
        before = self._positions()["end"]
        # A shard that is gone, or shorter than before, stays where it was.
        ends = dict(before)
        for shard, end in sorted(self.shards.ends().items()):
            at = before.get(shard, 0)
            ends[shard] = max(at, end if self.most is None else min(end, at + self.most))
        if ends != before:
            self._save(self.saved["start"], ends)
        return ends

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        return [
            _Range(shard, first, min(first + TASK_RECORDS, last))
            for shard, last in end.items()
            for first in range(start.get(shard, 0), last, TASK_RECORDS)
        ]

    def read(self, partition: _Range) -> Iterator[pa.RecordBatch]:
        for batch in self.shards.read(partition.shard, partition.first, partition.end):
            yield batch.select(list(RECORD_COLUMNS)).cast(ARROW_SCHEMA)


def record_stream(
    spark: SparkSession, shards: Shards, folder: str, most: int | None = 1_000_000, from_latest: bool = False
) -> DataFrame:
    """The records of ``shards`` as a stream, with at most ``most`` (None: all) from each shard in a micro-batch.

    ``folder`` belongs to one streaming query, like its checkpoint, and is kept as long. On its
    first start the stream begins with the first records, or ``from_latest`` after the last ones.
    A query with the trigger ``availableNow`` ends after one micro-batch, so let it take all.
    """
    # Ship this code with the tasks, so that executors need not have the package installed.
    for module in (files, sys.modules[__name__]):
        cloudpickle.register_pickle_by_value(module)

    class ShardedRecords(DataSource):
        @classmethod
        def name(cls) -> str:
            return "sharded_records"

        def schema(self) -> str:
            return RECORD_SCHEMA

        def streamReader(self, schema) -> DataSourceStreamReader:
            return _Reader(shards, folder, most, from_latest)

    spark.dataSource.register(ShardedRecords)
    return spark.readStream.format("sharded_records").load()
