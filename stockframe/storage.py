"""Helpers for the cluster's shared file system and the intermediate tables staged on it.

Jobs never overwrite a path. They write to new directories and only ever delete paths
created by the current process.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import ContextVar
from dataclasses import dataclass
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

T = TypeVar("T")

MAX_PARALLEL_WRITES = 8

_made_by_this_process: set[str] = set()
_tracked_stages: ContextVar[list[Stage]] = ContextVar("staged_on_the_way")


class Files:
    """Thin wrapper for the Hadoop FileSystem operations that Spark's readers and writers do not expose."""

    def __init__(self, spark: SparkSession, root: str):
        self.root = str(root).rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(self.root).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def absolute_root(self) -> str:
        return self._system.makeQualified(self._path(self.root)).toString()

    def exists(self, name: str = "") -> bool:
        return self._system.exists(self._path(self.path(name)))

    def names(self, pattern: str) -> list[str]:
        """List the paths matching a glob pattern, relative to the root."""
        statuses = self._system.globStatus(self._path(self.path(pattern))) or ()
        depth = pattern.count("/") + 1
        return sorted(
            "/".join(status.getPath().toString().split("/")[-depth:])
            for status in statuses
        )

    def size(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._system.getContentSummary(self._path(self.path(name))).getLength()

    def reserve(self, prefix: str) -> str:
        """Generate a unique name owned by this process, which ``discard`` may delete later."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        _made_by_this_process.add(self.path(name))
        return name

    def discard(self, name: str) -> None:
        """Delete ``name`` if this process created it or its top-level directory. Otherwise do nothing."""
        path = self.path(name)
        if self.path(
            name.partition("/")[0]
        ) in _made_by_this_process and ".." not in name.split("/"):
            self._system.delete(self._path(path), True)
            _made_by_this_process.discard(path)

    def discard_at_exit(self, name: str) -> None:
        """Like ``discard``, but deferred until the application exits."""
        if self.path(name) in _made_by_this_process:
            self._system.deleteOnExit(self._path(self.path(name)))

    def temporary_folder(self, prefix: str) -> str:
        """Create an empty directory that is deleted on application exit, and return its path."""
        name = self.reserve(prefix)
        self._system.mkdirs(self._path(self.path(name)))
        self.discard_at_exit(name)
        return self.path(name)

    def reveal(self, temp_name: str, name: str) -> None:
        """Commit a fully written temporary path by renaming it to ``name``, which must not exist."""
        source = self._path(self.path(temp_name))
        target = self._path(self.path(name))
        if self._system.exists(target) or not self._system.rename(source, target):
            self.discard(temp_name)
            raise FileExistsError(self.path(name))
        _made_by_this_process.discard(self.path(temp_name))

    def read_text(self, name: str) -> str:
        stream = self._system.open(self._path(self.path(name)))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Create a small text file atomically."""
        temp_name = self.reserve("_draft")
        stream = self._system.create(self._path(self.path(temp_name)), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.reveal(temp_name, name)
        _made_by_this_process.add(self.path(name))


def shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach: the session's ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="stockframe-"))
    return sc.getCheckpointDir()


def scratch_files(spark: SparkSession) -> Files:
    return Files(spark, f"{shared_folder(spark).rstrip('/')}/stockframe")


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared directory, for output with no caller-specified location."""
    return scratch_files(spark).path(f"{purpose}-{uuid.uuid4().hex}")


@dataclass(frozen=True)
class Stage:
    """A materialized intermediate table and the metrics observed while writing it."""

    rows: DataFrame
    totals: dict[str, Any]
    release: Callable[[], None]


def stage(
    rows: DataFrame,
    rows_per_file: int = 0,
    codec: str | None = None,
    split_by: Sequence[str] = (),
    **totals: Column,
) -> Stage:
    """Materialize ``rows`` as Parquet in the shared directory.

    Unlike a cache, the table survives executor loss and truncates the lineage. Unlike a
    checkpoint, it gives the planner accurate size statistics, supports column pruning, and can be
    released after each loop iteration; otherwise it is deleted on application exit. ``totals``
    are aggregates observed without an extra pass. ``rows_per_file`` limits file size for very large rows,
    ``codec`` overrides the session's Parquet compression, and ``split_by`` lists the partition columns.
    """
    spark = rows.sparkSession
    files = scratch_files(spark)
    name = files.reserve("stage")
    observation = Observation()
    if totals:
        rows = rows.observe(
            observation, *(metric.alias(key) for key, metric in totals.items())
        )
    writer = rows.write.option("maxRecordsPerFile", rows_per_file).partitionBy(
        *split_by
    )
    writer.parquet(files.path(name), compression=codec)
    files.discard_at_exit(name)
    staged = Stage(
        rows=spark.read.schema(rows.schema).parquet(files.path(name)),
        totals=observation.get if totals else {},
        release=lambda: files.discard(name),
    )
    _tracked_stages.get([]).append(staged)
    return staged


def stage_result(build: Callable[[], DataFrame]) -> Stage:
    """Stage the result of ``build`` and release all of its intermediate tables, even on failure.

    When called in a loop, only one iteration's intermediate tables exist at a time.
    """
    intermediates: list[Stage] = []
    token = _tracked_stages.set(intermediates)
    try:
        result = stage(build())
        intermediates.pop()
    finally:
        _tracked_stages.reset(token)
        for intermediate in intermediates:
            intermediate.release()
    _tracked_stages.get([]).append(result)
    return result


def run_in_parallel(spark: SparkSession, actions: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent Spark actions concurrently so that small jobs do not leave the cluster idle."""
    with ThreadPoolExecutor(MAX_PARALLEL_WRITES) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
