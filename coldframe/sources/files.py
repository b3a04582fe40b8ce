"""File utilities and JSON record logs for any Hadoop file system configured in the session."""

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted entry names of a directory, or an empty list if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    # Fetch all paths from the JVM as one string to avoid three Py4J round trips per entry.
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        fs.listStatus(hadoop_path)
    )
    joined_paths = getattr(spark._jvm, "org.apache.commons.lang3.ArrayUtils").toString(
        paths
    )[1:-1]
    parent = paths[0].getParent().toString().rstrip("/") if joined_paths else ""
    return sorted(f",{joined_paths}".split(f",{parent}/")[1:])


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory. Fails if ``target`` already exists."""
    (fs, src), (_, dst) = resolve_hadoop_path(spark, source), resolve_hadoop_path(
        spark, target
    )
    fs.mkdirs(dst.getParent())
    if fs.exists(dst) or not fs.rename(src, dst):
        raise FileExistsError(f"{target} was written by another job")


def move_if_present(spark: SparkSession, source: str, target: str) -> None:
    """Idempotent :func:`move`: do nothing if an earlier run or another job moved ``source``."""
    try:
        if exists(spark, source):
            move(spark, source, target)
    except (FileExistsError, Py4JJavaError):
        if exists(spark, source):
            raise


def find_last_sequence_number(
    spark: SparkSession, path_of: Callable[[int], str]
) -> int:
    """Binary search for the highest sequence number whose path exists, or 0 if none does.

    Assumes that the numbers are contiguous from 1.
    """

    def is_unused(number: int) -> bool:
        return not exists(spark, path_of(number))

    upper_bound = 1
    while not is_unused(upper_bound):
        upper_bound *= 2
    return (
        bisect_left(range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_unused)
        - 1
    )


@contextmanager
def working_folder(spark: SparkSession, parent: str, purpose: str) -> Iterator[str]:
    """Yield a unique temporary directory path and delete it on exit.

    This and :func:`create_session_temp_dir` are the only places where the library deletes files.
    """
    path = f"{parent}/{purpose}-{uuid.uuid4().hex}"
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    try:
        yield path
    finally:
        fs.delete(hadoop_path, True)


def create_session_temp_dir(spark: SparkSession, parent: str, purpose: str) -> str:
    """Create a unique temporary directory that is deleted when the application exits."""
    path = f"{parent}/{purpose}-{uuid.uuid4().hex}"
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


def read_json(spark: SparkSession, path: str) -> dict | None:
    """Read a small JSON file, or return None if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        # Read 4 KiB chunks: larger JVM responses take two writes, and TCP delays the second 40 ms.
        return json.loads(b"".join(iter(lambda: stream.readNBytes(4096), b"")))
    finally:
        stream.close()


class RecordLog:
    """An append-only directory of numbered JSON records, each immutable and written atomically.

    Used for dataset commits, deployments, training checkpoints and completed stages.
    Sequence numbers are contiguous and start at 0 or 1.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def last_number(self) -> int:
        """Return the highest sequence number, or 0 if the log is empty."""
        return find_last_sequence_number(self.spark, self._file)

    def read(self, number: int) -> dict | None:
        """Return the record with this sequence number, or None if it does not exist."""
        return read_json(self.spark, self._file(number))

    def latest(self) -> dict | None:
        """Return the latest record, or None if the log is empty."""
        return self.read(self.last_number())

    def write(self, number: int, record: dict) -> None:
        """Write a record atomically. Fails if another writer has already used ``number``."""
        temp_path = f"{self._file(number)}.{uuid.uuid4().hex}.draft"
        fs, hadoop_path = resolve_hadoop_path(self.spark, temp_path)
        stream = fs.create(hadoop_path, False)
        try:
            stream.write(json.dumps(record).encode())
        finally:
            stream.close()
        move(self.spark, temp_path, self._file(number))

    def append(self, record: dict) -> None:
        """Write a record with the next sequence number."""
        self.write(self.last_number() + 1, record)

    def _file(self, number: int) -> str:
        return f"{self.path}/{number:010d}.json"
