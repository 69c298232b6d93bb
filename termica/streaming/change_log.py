"""Change logs whose reads don't slow down as micro-batches add up.

Each micro-batch writes its rows to a folder of its own, as a plain change log does.
After every ``EVERY`` batches, all rows so far are merged into a snapshot, and a reader
takes the latest snapshot and the few batches after it. A small file names the snapshot
that counts. It is replaced in one step once the snapshot is whole, so a crash while
merging leaves the table as it was, and the batch that is then tried again merges anew.
Nothing is deleted: a reader that began before the switch finishes on what it found.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from termica.sources import files
from termica.streaming.pipelines import read_log, write_batch

EVERY = 20
CURRENT = "current.json"


class ChangeLog:
    """The table in ``folder``; ``merge`` reduces its rows to those that still matter.

    ``merge`` is applied again and again as rows are added, in any order and with repeated
    rows among them, and must give the same result however they were split.
    """

    def __init__(self, folder: str, merge: Callable[[DataFrame], DataFrame], every: int = EVERY) -> None:
        self.folder, self.merge, self.every = folder, merge, every

    def _current(self) -> tuple[int, str | None]:
        """The first generation of batches that isn't in the latest snapshot, and that snapshot."""
        store, path = files.open_store(self.folder)
        if store.get_file_info(f"{path}/{CURRENT}").type == fs.FileType.NotFound:
            return 0, None
        with store.open_input_stream(f"{path}/{CURRENT}") as f:
            current = json.loads(f.read())
        return current["generation"], current["snapshot"]

    def rows(self, spark: SparkSession, until: int | None = None) -> DataFrame | None:
        """The rows of all batches before they are merged, or None before the first; ``until`` leaves out later generations."""
        start, snapshot = self._current()
        parts = [spark.read.parquet(f"{self.folder}/{snapshot}")] if snapshot else []
        for generation in range(start, start + 1 if until is None else until):
            changes = read_log(spark, f"{self.folder}/changes/{generation}")
            if changes is not None:
                parts.append(changes.drop("batch_id"))
        if not parts:
            return None
        rows = parts[0]
        for part in parts[1:]:
            rows = rows.unionByName(part)
        return rows

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Add a micro-batch's rows, in place of those of an earlier try of the same batch."""
        generation = batch_id // self.every
        if generation > self._current()[0]:
            self._compact(rows.sparkSession, generation)
        write_batch(rows, f"{self.folder}/changes/{generation}", batch_id)

    def _compact(self, spark: SparkSession, generation: int) -> None:
        rows, snapshot = self.rows(spark, until=generation), None
        if rows is not None:
            snapshot = f"snapshots/{generation}-{uuid.uuid4().hex}"
            self.merge(rows).write.parquet(f"{self.folder}/{snapshot}")
        store, path = files.open_store(self.folder)
        current = {"generation": generation, "snapshot": snapshot}
        files.replace_file(store, f"{path}/{CURRENT}", json.dumps(current).encode())

    def read(self, spark: SparkSession) -> DataFrame | None:
        """The merged rows of all batches, or None before the first."""
        rows = self.rows(spark)
        return None if rows is None else self.merge(rows)
