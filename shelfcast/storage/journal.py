"""A commit log for atomic updates to a small JSON record."""

from __future__ import annotations

import json

from pyspark.sql import SparkSession

from shelfcast.storage.folder import HadoopFolder


class CommitLog:
    """A directory of sequentially numbered JSON files, the latest of which holds the current `record`.

    Uses optimistic concurrency control: the record is read once, and if another run commits in the meantime,
    `commit` fails instead of overwriting that run's changes.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._folder = HadoopFolder(spark, path)
        entries = [name for name in self._folder.names() if name.endswith(".json")]
        self.number = int(entries[-1].removesuffix(".json")) if entries else 0
        self.record: dict = (
            json.loads(self._folder.read_text(entries[-1])) if entries else {}
        )

    def commit(self, changes: dict) -> None:
        """Atomically update the record with the keys and values in `changes`."""
        record = {**self.record, **changes}
        self._folder.add_text(f"{self.number + 1:010d}.json", json.dumps(record))
        self.number += 1
        self.record = record
