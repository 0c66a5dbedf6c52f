"""Utilities for listing, reading and writing individual files by name from Spark tasks.

Spark's built-in readers skip empty files and keep the full listing on the driver, and its writers
cannot set file names. Tasks use Arrow filesystems instead: mounted disks, HDFS, S3, GCS and Azure.
"""

import functools
import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from kerbtime.filesystem import Folder

_ARROW_SCHEMES = {"s3a": "s3"}
_LISTING_SCHEMA = pa.schema(
    {"name": pa.string(), "modified_at": pa.timestamp("us", "UTC")}
)


def safe_name(text: str) -> str:
    """Percent-encode `text` as a single file name, preventing path traversal and hidden files."""
    return (
        re.sub(r"\A[._]", lambda match: f"%{ord(match[0]):02X}", quote(text, safe=""))
        or "%"
    )


class FileStore:
    """File access to a directory from Spark tasks, using relative, slash-separated paths."""

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = Folder(spark, folder).qualified()

    @functools.cached_property
    def _location(self) -> tuple[fs.FileSystem, str]:
        scheme, host, path = re.fullmatch(
            r"(\w+):(?://([^/]*))?(.*)", self.folder
        ).groups("")
        filesystem, root = fs.FileSystem.from_uri(
            f"{_ARROW_SCHEMES.get(scheme, scheme)}://{host}/"
        )
        return filesystem, root.rstrip("/") + path

    def _entries(self, subfolder: str) -> Iterator[tuple[str, fs.FileInfo]]:
        filesystem, root = self._location
        selector = fs.FileSelector(
            posixpath.join(root, subfolder), allow_not_found=True
        )
        for entry in filesystem.get_file_info(selector):
            if not entry.base_name.startswith((".", "_")):
                yield posixpath.join(subfolder, entry.base_name), entry

    def subfolders(self, subfolder: str = "") -> list[str]:
        """List the immediate subdirectories of `subfolder`."""
        return [path for path, entry in self._entries(subfolder) if not entry.is_file]

    def files(self, subfolder: str) -> Iterator[dict]:
        """Recursively yield the `name` and `modified_at` of each non-hidden file in `subfolder`."""
        for path, entry in self._entries(subfolder):
            if entry.is_file:
                yield {"name": path, "modified_at": entry.mtime}
            else:
                yield from self.files(path)

    def open(self, path: str) -> pa.NativeFile:
        """Open a file for reading."""
        filesystem, root = self._location
        return filesystem.open_input_stream(f"{root}/{path}", compression=None)

    def read(self, path: str) -> bytes:
        """Read an entire file as bytes."""
        with self.open(path) as file:
            return file.read()

    @contextmanager
    def create(self, path: str) -> Iterator[pa.NativeFile]:
        """Open a temp file for writing and move it to `path` on success, so retries are safe."""
        filesystem, root = self._location
        parent_dir = posixpath.dirname(f"{root}/{path}")
        temp_path = f"{parent_dir}/.{uuid.uuid4().hex}"
        filesystem.create_dir(parent_dir)
        with filesystem.open_output_stream(temp_path, compression=None) as file:
            yield file
        filesystem.move(temp_path, f"{root}/{path}")

    def put(self, path: str, content: bytes) -> None:
        """Write a file, skipping unchanged content to preserve the modification time."""
        try:
            is_unchanged = self.read(path) == content
        except FileNotFoundError:
            is_unchanged = False
        if not is_unchanged:
            with self.create(path) as file:
                file.write(content)

    def content(self, path_col: Column | str) -> Column:
        """Return a binary column of file contents, read only for rows that pass query filters."""

        def read_files(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for paths in batches:
                for path in paths.to_pylist():
                    yield pa.array([self.read(path)], pa.binary())

        return arrow_udf(read_files, "binary")(path_col)


def get_file_parallelism(spark: SparkSession) -> int:
    """Return an explicit partition count for file processing.

    The cost depends on the files rather than the row size, so partitions must not be coalesced.
    """
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions", "1"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def list_files(spark: SparkSession, store: FileStore) -> DataFrame:
    """List the `name` and `modified_at` of files at least two directories deep, using executors."""

    def list_subfolders(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for parent_dir in store.subfolders():
            yield pa.record_batch(
                {"folder": pa.array(store.subfolders(parent_dir), pa.string())}
            )

    def list_folder_files(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for folder in batch["folder"].to_pylist():
                yield pa.RecordBatch.from_pylist(
                    list(store.files(folder)), _LISTING_SCHEMA
                )

    return (
        spark.range(1, numPartitions=1)
        .mapInArrow(list_subfolders, "folder string")
        .repartition(get_file_parallelism(spark), "folder")
        .mapInArrow(list_folder_files, "name string, modified_at timestamp")
        .repartition(get_file_parallelism(spark), "name")
    )
