"""Versioned output tables with atomic commits, so an interrupted job cannot corrupt them."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfcast.actions import distinct_values
from shelfcast.operators.rows import union_by_name
from shelfcast.session import create_empty_df
from shelfcast.storage.folder import HadoopFolder
from shelfcast.storage.journal import CommitLog
from shelfcast.storage.layout import LOSSLESS_CSV_OPTIONS, repartition_for_write
from shelfcast.storage.scratch import working_tables

_UNPARTITIONED_KEY = ""
_FORMAT_OPTIONS = {"parquet": {}, "csv": LOSSLESS_CSV_OPTIONS}
# When a partition spans more versions than this, its newer versions are compacted into one.
MAX_PIECES = 16


class VersionedTable:
    """Standard Spark output directories, plus a commit log that tracks which of them are current.

    Every write goes to a new `version=...` directory and then becomes visible in a single commit. As a result, a
    job can read the table it is replacing, an interruption at any point leaves the old rows readable, and
    unaffected partitions are not copied. This class never deletes data; see `superseded_folders`.

    A *partition* is one value of the first column of `partition_by`, usually a store. `partition_by` and
    `file_format` only apply to a new table; an existing one keeps its own. CSV is for readers outside Spark.
    A large partition is written by many tasks; set `one_file_each` if those readers need one file per partition.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Sequence[str] = (),
        file_format: str = "parquet",
        one_file_each: bool = False,
    ):
        self.spark = spark
        self.path = path
        self._journal = CommitLog(spark, f"{path}/_journal")
        self._partition_by = self._journal.record.get(
            "partition_by", list(partition_by)
        )
        self._format = self._journal.record.get("format", file_format)
        self._one_file_each = one_file_each
        self._key = self._journal.record.get("key", [])

    def exists(self) -> bool:
        return bool(self._journal.record)

    @property
    def partitions(self) -> list[str]:
        """The committed partitions, including empty ones."""
        return list(self._versions)

    def has_partitions(self, partitions: Iterable) -> bool:
        return all(str(key) in self._versions for key in partitions)

    @property
    def position(self) -> int | None:
        """The last committed input offset, such as a micro-batch ID."""
        return self.note("position")

    def note(self, name: str):
        """Return a commit metadata value, or None if unset. Write methods accept metadata as keyword arguments."""
        return self._journal.record.get(name)

    def read(self, partitions: Iterable | None = None) -> DataFrame:
        """Read the current snapshot of the table, optionally limited to `partitions`."""
        if not self.exists():
            raise FileNotFoundError(f"nothing has been saved to {self.path}")
        return self._scan(self._pieces(partitions))

    def replace(
        self,
        rows: DataFrame,
        partitions: Iterable | None = None,
        placed: bool = False,
        **metadata,
    ) -> None:
        """Replace the whole table, or only `partitions`. A listed partition with no new rows becomes empty.

        Set `placed` to skip repartitioning when each task already holds rows for only a few table partitions.
        """
        new_versions = self._write(rows, placed)
        if partitions is not None:
            truncated = {str(key): [] for key in partitions}
            if unexpected_partitions := sorted(new_versions.keys() - truncated.keys()):
                raise ValueError(
                    f"rows for partitions that are not being replaced: {unexpected_partitions}"
                )
            new_versions = {**self._versions, **truncated, **new_versions}
        self._commit(rows.schema, new_versions, metadata)

    def overwrite(self, rows: DataFrame) -> None:
        """Replace only the partitions present in `rows` (dynamic partition overwrite)."""
        self._commit(rows.schema, {**self._versions, **self._write(rows)}, {})

    def save(
        self, rows: DataFrame, partitions: Sequence | None = None, placed: bool = False
    ) -> DataFrame:
        """Call `replace`, then read back the written rows."""
        self.replace(rows, partitions, placed)
        return self.read(partitions)

    def append(self, rows: DataFrame, placed: bool = False, **metadata) -> None:
        """Append rows to the table, then compact it if needed."""
        updated_versions = {
            key: self._versions.get(key, []) + new
            for key, new in self._write(rows, placed).items()
        }
        self._commit(rows.schema, {**self._versions, **updated_versions}, metadata)
        self._compact()

    def upsert(
        self,
        updates_df: DataFrame,
        key: Sequence[str],
        combine: Callable[[DataFrame], DataFrame] | None = None,
        placed: bool = False,
        **metadata,
    ) -> None:
        """Upsert `updates_df`, one row per `key`. Only the updates are written; they supersede existing rows on read.

        If given, `combine` first reduces each update and its matching existing row to a single row.
        """
        self._key = list(key)
        if combine is None or not self.exists():
            self.append(updates_df, placed, **metadata)
            return
        with working_tables(self.spark) as materialize:
            updates_df = materialize(updates_df)
            partitions = (
                distinct_values(updates_df, self._partition_by[0])
                if self._partition_by
                else None
            )
            self.append(
                combine(
                    union_by_name(
                        updates_df, self._scan(self._pieces(partitions), updates_df)
                    )
                ),
                **metadata,
            )

    def current_folders(self, partitions: Iterable | None = None) -> list[str]:
        """Return the data directories of the current snapshot, for readers outside Spark."""
        return self._folders(self._pieces(partitions))

    def superseded_folders(self) -> list[str]:
        """Return data directories not in the current snapshot. They can be deleted while no job is using the table."""
        dir_entries = [
            name.partition("=") for name in HadoopFolder(self.spark, self.path).names()
        ]
        return [
            self._folder(version, key)
            for column, _, version in dir_entries
            if column == "version"
            for key in self._keys_in(version)
            if version not in self._versions.get(key, ())
        ]

    @property
    def _versions(self) -> dict[str, list[str]]:
        return self._journal.record.get("versions", {})

    def _pieces(self, partitions: Iterable | None) -> dict[str, list[str]]:
        """Map each requested partition to its active versions, oldest first."""
        partition_keys = self._versions if partitions is None else map(str, partitions)
        return {key: self._versions.get(key, []) for key in partition_keys}

    def _folders(
        self, snapshot: dict[str, list[str]], version_slice: slice = slice(None)
    ) -> list[str]:
        return [
            self._folder(version, key)
            for key, versions in snapshot.items()
            for version in versions[version_slice]
        ]

    def _folder(self, version: str, key: str = _UNPARTITIONED_KEY) -> str:
        version_dir = f"{self.path}/version={version}"
        return (
            version_dir
            if key == _UNPARTITIONED_KEY
            else f"{version_dir}/{self._partition_by[0]}={key}"
        )

    def _keys_in(self, version: str) -> list[str]:
        if not self._partition_by:
            return [_UNPARTITIONED_KEY]
        return [
            name.partition("=")[2]
            for name in HadoopFolder(self.spark, self._folder(version)).names()
            if "=" in name
        ]

    def _scan(
        self, snapshot: dict[str, list[str]], keys_df: DataFrame | None = None
    ) -> DataFrame:
        """Read the rows not superseded by a later version (merge-on-read), optionally only for the keys in `keys_df`.

        A partition's latest version needs no deduplication. Older versions are anti-joined with the keys written
        since, which Spark broadcasts while their files are small, so a small update does not shuffle existing data.
        """
        schema = StructType.fromJson(self._journal.record["schema"])
        key_conditions = [
            F.col(name).eqNullSafe(F.col(f"_{name}")) for name in self._key
        ]

        def read_versions(version_slice: slice) -> DataFrame:
            reader = self.spark.read.schema(schema).options(
                basePath=self.path, **_FORMAT_OPTIONS[self._format]
            )
            df = reader.load(self._folders(snapshot, version_slice), self._format)
            return (
                df
                if keys_df is None
                else df.join(
                    _select_prefixed(keys_df, self._key), key_conditions, "left_semi"
                )
            )

        max_version_count = max(map(len, snapshot.values()), default=0)
        if not max_version_count:
            return create_empty_df(self.spark, schema)
        if not self._key or max_version_count == 1:
            return read_versions(slice(None)).select(schema.names)
        newer_keys_df = _select_prefixed(
            read_versions(slice(1, None)), [*self._key, "version"]
        )
        retained_df = read_versions(slice(-1)).join(
            newer_keys_df, [*key_conditions, F.expr("version < _version")], "left_anti"
        )
        return union_by_name(retained_df, read_versions(slice(-1, None))).select(
            schema.names
        )

    def _write(self, rows: DataFrame, placed: bool = False) -> dict[str, list[str]]:
        version = f"v{self._journal.number:010d}-{uuid4().hex}"
        if self._partition_by and not placed:
            column = self._partition_by[0]
            rows = (
                rows.repartition(column)
                if self._one_file_each
                else repartition_for_write(rows, column)
            )
        writer = rows.write.partitionBy(self._partition_by)
        writer.save(
            self._folder(version), self._format, **_FORMAT_OPTIONS[self._format]
        )
        return {key: [version] for key in self._keys_in(version)}

    def _compact(self) -> None:
        """Compact partitions with too many versions, skipping leading versions larger than all later ones combined."""
        retained, to_compact = {}, {}
        for key, versions in self._versions.items():
            if len(versions) > MAX_PIECES:
                sizes = [
                    HadoopFolder(self.spark, self._folder(version, key)).size()
                    for version in versions
                ]
                start_index = next(
                    (i for i in range(MAX_PIECES) if sizes[i] <= sum(sizes[i + 1 :])), 0
                )
                retained[key], to_compact[key] = (
                    versions[:start_index],
                    versions[start_index:],
                )
        if to_compact:
            df = self._scan(to_compact)
            compacted_versions = {
                key: retained[key] + new for key, new in self._write(df).items()
            }
            self._commit(df.schema, {**self._versions, **compacted_versions}, {})

    def _commit(
        self, schema: StructType, versions: dict[str, list[str]], metadata: dict
    ) -> None:
        layout = {
            "format": self._format,
            "partition_by": self._partition_by,
            "key": self._key,
        }
        non_null_metadata = {
            name: value for name, value in metadata.items() if value is not None
        }
        self._journal.commit(
            {
                **layout,
                "schema": schema.jsonValue(),
                "versions": versions,
                **non_null_metadata,
            }
        )


def _select_prefixed(rows: DataFrame, names: Sequence[str]) -> DataFrame:
    """Select columns, prefixing each name with an underscore to avoid ambiguous references in a join."""
    return rows.select(*(F.col(name).alias(f"_{name}") for name in names))
