"""Spark data source for exploring the paginated API with ``spark.read`` or SQL.

    spark.dataSource.register(PagedApi)
    elements_df = spark.read.format("paged_api").option("filter", "stockMode=positiveOnly").load(url)

Responses are not persisted, so every action calls the API again, and pagination drift fails the read.
Jobs use ``sources.api``, which backfills gaps and can resume. A ``where`` clause is evaluated by Spark and
not pushed down to the API: Spark 4.1 would reuse a pushed filter for all later queries on the same DataFrame.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import StructType

from stockframe.sources import client

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SETTINGS = {
    "page_size": int,
    "max_in_flight": int,
    "max_attempts": int,
    "timeout": float,
    "wait_seconds": float,
}


class PagedApi(DataSource):
    """Data source that returns each element once, with ``position``, ``page_offset`` and its JSON as ``raw``.

    Supported options are ``filter`` and the numeric settings of ``Endpoint``; put other query parameters in the
    URL. Credentials are read only from the environment, because Spark exposes options in query plans.
    """

    transport = staticmethod(client.http_get)

    @classmethod
    def name(cls) -> str:
        return "paged_api"

    def schema(self) -> str:
        return "position long, page_offset long, raw string"

    def reader(self, schema: StructType) -> DataSourceReader:
        if unknown_options := set(self.options) - {"path", "filter", *_SETTINGS}:
            raise ValueError(f"Unknown options: {', '.join(sorted(unknown_options))}.")
        settings = {
            name: cast(self.options[name])
            for name, cast in _SETTINGS.items()
            if name in self.options
        }
        filters = tuple(filter(None, [self.options.get("filter")]))
        return _PagedApiReader(
            client.Endpoint(
                self.options["path"],
                filters=filters,
                transport=self.transport,
                **settings,
            )
        )


@dataclass(frozen=True)
class _PageBoundary:
    """The row keys immediately ``before`` and ``after`` an offset, taken from a single response."""

    offset: int
    before: list[int]
    after: list[int]


class _PagedApiReader(DataSourceReader):
    def __init__(self, endpoint: client.Endpoint):
        self.endpoint = endpoint

    def partitions(self) -> list[InputPartition]:
        """Plan one page range per concurrent request. Adjacent partitions validate against a shared boundary response."""
        page_size = self.endpoint.page_size
        num_pages = math.ceil(
            (self.endpoint.fetch_page(0, 1)[-1].declared_size or 1) / page_size
        )
        rows_per_partition = (
            math.ceil(num_pages / self.endpoint.max_in_flight) * page_size
        )
        inner_boundaries = map(
            self._border,
            range(rows_per_partition, num_pages * page_size, rows_per_partition),
        )
        return list(
            map(
                InputPartition,
                pairwise([_PageBoundary(0, [], []), *inner_boundaries, None]),
            )
        )

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        (boundary, end), overlap = partition.value, self.endpoint.border_rows
        while boundary != end:
            offset = boundary.offset
            next_offset = boundary.offset + self.endpoint.page_size
            page = self.endpoint.fetch_page(offset)[-1]
            is_contiguous = offset == 0 or page.row_keys[:overlap] == boundary.after
            boundary = (
                end
                if page.at_end or (end and end.offset == next_offset)
                else self._border(next_offset)
            )
            if not is_contiguous or (
                boundary and page.row_keys[-overlap:] != boundary.before
            ):
                raise client.ScanError(
                    f"{self.endpoint.url} shifted while the page at {offset} was read."
                )
            rows = client.extract_raw_rows(page.body)
            position_columns = [range(offset, offset + len(rows)), [offset] * len(rows)]
            columns = [
                *(pa.array(values, pa.int64()) for values in position_columns),
                pa.array(rows, pa.string()),
            ]
            yield pa.record_batch(columns, ["position", "page_offset", "raw"])

    def _border(self, offset: int) -> _PageBoundary:
        overlap = self.endpoint.border_rows
        keys = self.endpoint.fetch_page(offset - overlap, 2 * overlap)[-1].row_keys
        return _PageBoundary(offset, keys[:overlap], keys[overlap:])
