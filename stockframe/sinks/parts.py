"""A manifest-based table of named parts, each of which can be replaced atomically.

Spark's overwrite mode deletes the old files before the new ones are in place, so a failure
mid-write loses both. Here every write goes to a new directory and is committed by a small manifest
that lists the active directories. A table supports only one writer at a time.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Mapping, Sequence
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stockframe.sinks.formats import create_reader, create_writer
from stockframe.storage import Files

_MANIFEST_NAME_FORMAT = "_manifest-{:010d}.json"
_MAX_RETAINED_MANIFESTS = 10


class ManifestTable:
    def __init__(self, spark: SparkSession, root: str, file_format: str = "parquet"):
        self.spark = spark
        self.files = Files(spark, root)
        self.file_format = file_format

    def names(self) -> list[str]:
        return sorted(self._manifest()["parts"])

    def version(self) -> int:
        """Return the number of commits so far."""
        return self._manifest()["version"]

    def notes(self) -> dict[str, Any]:
        """Return the custom metadata committed with the data."""
        return self._manifest()["notes"]

    def sizes(self) -> dict[str, int]:
        """Return the size of each part in bytes."""
        manifest = self._manifest()
        return {
            name: manifest.get("bytes", {}).get(name, 0) for name in manifest["parts"]
        }

    def location(self, name: str) -> str:
        """Return a part's directory, for tools that read the files directly."""
        return self.files.path(self._manifest()["parts"][name])

    def read(self, names: Iterable[str] | None = None) -> DataFrame | None:
        """Read the named parts (default: all). Return ``None`` if the table has never been written."""
        manifest = self._manifest()
        if manifest["schema"] is None:
            return None
        parts = manifest["parts"]
        schema = StructType.fromJson(manifest["schema"])
        paths = [
            self.files.path(parts[name]) for name in (parts if names is None else names)
        ]
        if not paths:
            return self.spark.createDataFrame([], schema).limit(0)
        return create_reader(self.spark, schema, self.file_format).load(paths)

    def put(
        self,
        name: str,
        rows: DataFrame,
        drop: Iterable[str] = (),
        notes: Mapping[str, Any] | None = None,
        **options: Any,
    ) -> None:
        """Atomically add or replace one part, drop others and update metadata. ``options`` are passed to the writer."""
        self.put_folder(
            name,
            create_writer(rows, self.file_format).options(**options).save,
            rows.schema,
            drop,
            notes,
        )

    def put_folder(
        self,
        name: str,
        write_fn: Callable[[str], None],
        schema: StructType,
        drop: Iterable[str] = (),
        notes: Mapping[str, Any] | None = None,
    ) -> None:
        """Like ``put``, but call ``write_fn`` with a new path to write a part with a custom layout."""
        directory = self.files.reserve(name)
        write_fn(self.files.path(directory))
        self._commit({name: directory}, schema, drop, notes)

    def drop(self, names: Sequence[str]) -> None:
        if names:
            self._commit({}, self.schema(), names)

    def schema(self) -> StructType:
        """Return the schema of the latest commit."""
        return StructType.fromJson(self._manifest()["schema"])

    def put_split(
        self,
        rows: DataFrame,
        partition_by: Sequence[str],
        part_name_fn: Callable[..., str],
        required_parts: Iterable[str] = (),
        drop: Iterable[str] = (),
    ) -> list[str]:
        """Add or replace one part per distinct value of the ``partition_by`` columns in a single job.

        ``part_name_fn`` builds a part's name from its partition values, passed as strings. Parts in
        ``required_parts`` are replaced even if they receive no rows. Return the names of the written parts.
        """
        directory = self.files.reserve("split")
        # Partition by copies of the columns so the originals stay in the files and each part can be read on its own.
        partition_columns = {f"by_{name}": F.col(name) for name in partition_by}
        create_writer(
            rows.withColumns(partition_columns), self.file_format
        ).partitionBy(*partition_columns).save(self.files.path(directory))
        parts = {}
        for path in self.files.names(
            "/".join([directory, *(f"{column}=*" for column in partition_columns)])
        ):
            partition_values = [
                unquote(segment.partition("=")[2]) for segment in path.split("/")[1:]
            ]
            parts[part_name_fn(*partition_values)] = path
        for name in set(required_parts) - set(parts):
            parts[name] = f"{directory}/{name}"
            create_writer(rows.limit(0), self.file_format).save(
                self.files.path(parts[name])
            )
        self._commit(parts, rows.schema, drop)
        if not parts:
            self.files.discard(directory)
        return sorted(parts)

    def unused_folders(self) -> list[str]:
        """List replaced or incomplete directories orphaned by other processes, for a retention job to delete."""
        active_dirs = _get_part_directories(self._manifest()["parts"])
        top_level_dirs, partition_dirs = self.files.names("[!_]*"), []
        for parent_dir, depth in {
            (path.partition("/")[0], path.count("/"))
            for path in active_dirs
            if "/" in path
        }:
            partition_dirs += self.files.names(parent_dir + "/[!_]*" * depth)
        return [
            self.files.path(name)
            for name in sorted({*top_level_dirs, *partition_dirs} - active_dirs)
        ]

    def _manifest(self) -> dict[str, Any]:
        manifest_files = self.files.names("_manifest-*.json")
        if not manifest_files:
            return {"version": 0, "schema": None, "parts": {}, "notes": {}}
        return json.loads(self.files.read_text(manifest_files[-1]))

    def _commit(
        self,
        new_parts: Mapping[str, str],
        schema: StructType,
        drop: Iterable[str] = (),
        notes: Mapping[str, Any] | None = None,
    ) -> None:
        old_manifest = self._manifest()
        dropped_parts = set(drop)
        retained_parts = {
            name: path
            for name, path in old_manifest["parts"].items()
            if name not in dropped_parts
        }
        new_manifest = {
            "version": old_manifest["version"] + 1,
            "schema": schema.jsonValue(),
            "parts": {**retained_parts, **new_parts},
            "bytes": {
                **{
                    name: size
                    for name, size in old_manifest.get("bytes", {}).items()
                    if name in retained_parts
                },
                **{name: self.files.size(path) for name, path in new_parts.items()},
            },
            "notes": {**old_manifest["notes"], **(notes or {})},
        }
        self.files.write_text(
            _MANIFEST_NAME_FORMAT.format(new_manifest["version"]),
            json.dumps(new_manifest),
        )
        self.files.discard(
            _MANIFEST_NAME_FORMAT.format(
                new_manifest["version"] - _MAX_RETAINED_MANIFESTS
            )
        )
        for directory in _get_part_directories(
            old_manifest["parts"]
        ) - _get_part_directories(new_manifest["parts"]):
            self.files.discard(directory)


def _get_part_directories(parts: Mapping[str, str]) -> set[str]:
    """Return each part's directory, plus the shared top-level directories of nested parts."""
    return {
        directory
        for path in parts.values()
        for directory in (path, path.partition("/")[0])
    }
