"""File access from Python tasks, where PyArrow's file systems are available but Hadoop's are not.

A *location* is a Hadoop-style path including its scheme: `s3a://bucket/a b.csv` or `file:/data/a b.csv`.
"""

from __future__ import annotations

import io
import math
import os
import re
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.storage.folder import HadoopFolder

# Target bytes per task, which must be re-read if its executor is lost. `OPEN_BYTES` is the cost of opening a file.
TASK_BYTES = 256 << 20
OPEN_BYTES = 1 << 20

_URI_PATTERN = re.compile(r"([a-z][a-z0-9+.-]*):(?://([^/]*))?(.*)", re.DOTALL)
# PyArrow S3 client option -> the equivalent Hadoop configuration key.
_S3_SETTINGS = {
    "endpoint_override": "fs.s3a.endpoint",
    "region": "fs.s3a.endpoint.region",
    "access_key": "fs.s3a.access.key",
    "secret_key": "fs.s3a.secret.key",
    "session_token": "fs.s3a.session.token",
}

FileSystemFactory = Callable[[str, Mapping[str, str]], tuple[fs.FileSystem, str]]


def _connect_azure(authority: str, _: Mapping[str, str]) -> tuple[fs.FileSystem, str]:
    container, _, host = authority.partition("@")
    return fs.AzureFileSystem(host.partition(".")[0]), container


# URI scheme -> factory that takes the host or bucket and the S3 options, and returns a file system and path prefix.
# Add an entry to support another storage backend.
FILE_SYSTEMS: dict[str, FileSystemFactory] = {
    "file": lambda *_: (fs.LocalFileSystem(), ""),
    "hdfs": lambda host, _: (fs.HadoopFileSystem.from_uri(f"hdfs://{host}"), ""),
    "gs": lambda bucket, _: (fs.GcsFileSystem(), bucket),
    **dict.fromkeys(
        ("s3", "s3a"), lambda bucket, options: (fs.S3FileSystem(**options), bucket)
    ),
    **dict.fromkeys(("abfs", "abfss"), _connect_azure),
}


@dataclass
class FileAccess:
    """Lists and opens locations. Created on the driver, it connects lazily on first use in a task."""

    connectors: Mapping[str, FileSystemFactory]
    s3_options: Mapping[str, str] = field(repr=False)
    _connected: dict = field(default_factory=dict)

    @classmethod
    def of(cls, spark: SparkSession) -> FileAccess:
        hadoop_conf = spark._jsc.hadoopConfiguration()
        options = {
            option: value
            for option, conf_key in _S3_SETTINGS.items()
            if (value := hadoop_conf.get(conf_key))
        }
        return cls(dict(FILE_SYSTEMS), options)

    def entries(self, folder: str) -> Iterator[fs.FileInfo]:
        """List a folder's files and subfolders non-recursively. A missing folder yields nothing.

        Local or mounted folders of any size are streamed. PyArrow's other clients load the full listing at once.
        """
        filesystem, path = self._find(folder)
        if isinstance(filesystem, fs.LocalFileSystem):
            file_infos = map(filesystem.get_file_info, _iter_mounted_paths(path))
        else:
            file_infos = filesystem.get_file_info(
                fs.FileSelector(path, allow_not_found=True)
            )
        return (
            entry
            for entry in file_infos
            if entry.type in (fs.FileType.File, fs.FileType.Directory)
        )

    def open(self, location: str) -> io.BufferedReader:
        filesystem, path = self._find(location)
        return io.BufferedReader(filesystem.open_input_file(path), 1 << 16)

    def _find(self, location: str) -> tuple[fs.FileSystem, str]:
        scheme, authority, path = _URI_PATTERN.fullmatch(location).groups("")
        if (scheme, authority) not in self._connected:
            self._connected[scheme, authority] = self.connectors[scheme](
                authority, self.s3_options
            )
        filesystem, prefix = self._connected[scheme, authority]
        return filesystem, prefix + path


def resolve_location(spark: SparkSession, path: str) -> str:
    """Resolve any path Spark accepts to a location, including relative, schemeless and mount table paths."""
    location = (
        path
        if path.partition(":")[0] in FILE_SYSTEMS
        else HadoopFolder(spark, path).location()
    )
    if (scheme := location.partition(":")[0]) not in FILE_SYSTEMS:
        raise ValueError(
            f"tasks cannot open {location}; add '{scheme}' to {__name__}.FILE_SYSTEMS"
        )
    return location.rstrip("/")


def estimate_read_tasks(files_df: DataFrame) -> int:
    """Estimate from `size_bytes` the number of tasks needed to read the files at `TASK_BYTES` per task."""
    return math.ceil(
        (files_df.agg(F.sum(F.col("size_bytes") + OPEN_BYTES)).first()[0] or 0)
        / TASK_BYTES
    )


def repartition_reads(reads_df: DataFrame, min_partitions: int = 1) -> DataFrame:
    """Repartition rows that each describe a read. The rows are tiny, so Spark would otherwise coalesce them."""
    spark = reads_df.sparkSession
    default_partitions = max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    return reads_df.repartition(max(default_partitions, min_partitions))


def _iter_mounted_paths(folder: str) -> Iterator[str]:
    try:
        entries = os.scandir(folder)
    except FileNotFoundError:
        return
    with entries:
        yield from (entry.path for entry in entries)
