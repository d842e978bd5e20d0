"""Checkpoint API responses as they arrive, so completed requests do not have to be repeated.

``max_in_flight`` tasks each make one request at a time. Requests run in batches (``wave``) that are committed
independently. Losing an executor repeats only its share of one batch. A run that fails on an API error keeps
its responses, and the next run, in any process and with any credentials, fetches only what is missing.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from itertools import islice
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from stockframe.operators.borders import BORDERS, PAGES
from stockframe.operators.relational import number_rows
from stockframe.sinks.parts import ManifestTable
from stockframe.sources.client import Endpoint, ScanError
from stockframe.storage import Stage, scratch_files, stage

PAGES_PER_TASK = 500
DOCUMENTS_PER_TASK = 5_000
# A page can be up to 2 MB, and Spark's Parquet reader loads thousands of rows from a file per batch.
PAGES_PER_FILE = 64
# Read batches also end at row group boundaries. Capping row groups by bytes lets many small responses share a file.
_SMALL_ROW_GROUP_OPTIONS = {
    "compression": "snappy",
    "parquet.block.size": 4 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 16,
}


@contextmanager
def resumable(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield a ledger directory that is cleared on success and retained on failure so the next run can resume."""
    yield folder
    table = ManifestTable(spark, folder)
    table.drop(table.names())


def read_progress(spark: SparkSession, folder: str) -> Row | None:
    """Return progress metrics for the ledger in ``folder``, or ``None`` if it is empty. Response bodies are not read.

    ``rows_declared`` covers the collections that have responded so far, and is null for documents. ``starts`` is the
    run count. ``failure`` is the error that ended the latest run, or null if it was killed or is still running.
    """
    table = ManifestTable(spark, folder)
    if not table.names():
        return None
    log_df = table.read()
    run_count = table.notes()["starts"]
    failure = F.expr(f"min(if(fetched_in = {run_count}, failure, NULL)) AS failure")
    if log_df.columns == DocumentLedger.schema.names:
        counts_df = log_df.agg(
            F.expr("count(href) AS kept"), F.expr("bigint(NULL) AS declared"), failure
        )
    else:
        counts_df = log_df.groupBy("scan").agg(
            F.expr(f"sum(if(sweep = {PAGES}, array_size(row_keys), 0)) AS kept"),
            F.expr(
                "max_by(declared_size, if(at_end IS NULL, NULL, page_id)) AS declared"
            ),
            failure,
        )
    agg_exprs = [
        "coalesce(sum(kept), 0) AS rows_kept",
        "sum(declared) AS rows_declared",
        "min(failure) AS failure",
    ]
    return counts_df.selectExpr(f"{run_count} AS starts", *agg_exprs).first()


class _Ledger:
    """Base class for response checkpoints. Without a ``folder``, responses last only until the application exits."""

    schema: pa.Schema
    rows_per_batch: int
    write_options: Mapping[str, Any] = {}

    def __init__(
        self, spark: SparkSession, endpoint: Endpoint, folder: str | None = None
    ):
        self.spark, self.endpoint = spark, endpoint
        self._table = ManifestTable(
            spark, folder or scratch_files(spark).temporary_folder("answers")
        )
        # Store only a hash, because parameters may contain a token.
        request_config = (
            endpoint.url,
            endpoint.filters,
            sorted(endpoint.parameters.items()),
            endpoint.page_size,
        )
        self._subject = hashlib.sha256(repr(request_config).encode()).hexdigest()
        metadata = self._table.notes() if self._table.names() else {}
        if metadata.get("subject", self._subject) != self._subject:
            raise ValueError(
                f"{folder} holds the answers for another address, filter or page size."
            )
        self.start = metadata.get("starts", 0) + 1

    def log(self) -> DataFrame:
        """Return all records so far. ``fetched_in`` is the 1-based run number; ``failure`` is the error that ended a run."""
        stored_df = self._table.read()
        return (
            self.spark.createDataFrame([], _to_spark_schema(self.schema)).limit(0)
            if stored_df is None
            else stored_df
        )

    def forget(self) -> None:
        """Drop all stored responses so the next run starts from scratch."""
        self._table.drop(self._table.names())

    def _record(
        self,
        requests_df: DataFrame,
        fetch_fn: Callable[[Iterable[dict]], Iterator[dict[str, Any]]],
    ) -> None:
        """Apply ``fetch_fn`` to each partition and commit the responses before raising any ``ScanError``.

        Failing inside a task would lose its responses, and Spark's task retries would resend rejected credentials.
        """
        schema = self.schema
        batch_size = self.rows_per_batch
        run_number = self.start

        def fetch_until_error(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[dict[str, Any]]:
            try:
                yield from fetch_fn(
                    row for batch in batches for row in batch.to_pylist()
                )
            except ScanError as error:
                yield {"failure": str(error)}

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            responses = fetch_until_error(batches)
            while records := [
                {**response, "fetched_in": run_number}
                for response in islice(responses, batch_size)
            ]:
                yield pa.RecordBatch.from_pylist(records, schema)

        observation = Observation()
        responses_df = requests_df.mapInArrow(
            process_partition, _to_spark_schema(schema)
        ).observe(observation, F.min("failure").alias("failure"))
        metadata = {"subject": self._subject, "starts": run_number}
        self._table.put(
            f"wave-{self._table.version():06d}",
            responses_df,
            notes=metadata,
            **self.write_options,
        )
        if failure := observation.get["failure"]:
            raise ScanError(failure)


class PageLedger(_Ledger):
    """Checkpoint of every page request and raw response for the collections given by ``narrow(endpoint, scan)``."""

    schema = pa.schema(
        {
            "scan": pa.string(),
            "sweep": pa.int32(),
            "page_offset": pa.int64(),
            "page_limit": pa.int32(),
            "page_id": pa.int64(),
            "attempt": pa.int32(),
            "requested_at": pa.timestamp("us"),
            "elapsed_ms": pa.int32(),
            "status": pa.int32(),
            "retry_after": pa.int32(),
            "body": pa.string(),
            "row_keys": pa.list_(pa.int64()),
            "declared_size": pa.int64(),
            "at_end": pa.bool_(),
            "fetched_in": pa.int32(),
            "failure": pa.string(),
        }
    )
    rows_per_batch, write_options = 8, _SMALL_ROW_GROUP_OPTIONS

    def __init__(
        self,
        spark: SparkSession,
        endpoint: Endpoint,
        folder: str | None = None,
        narrow: Callable[[Endpoint, str], Endpoint] = lambda endpoint, scan: endpoint,
        pages_per_task: int = PAGES_PER_TASK,
    ):
        super().__init__(spark, endpoint, folder)
        self._narrow = narrow
        self._wave_size = 2 * endpoint.max_in_flight * pages_per_task

    def answers(self) -> DataFrame:
        """Return the requests that received a complete page."""
        return self.log().where("at_end IS NOT NULL")

    def fetch(self, plan_requests: Callable[[], DataFrame]) -> None:
        """Fetch each planned request (``scan``, ``sweep``, ``page_offset``, ``page_limit``) that is not yet stored.

        Low offsets go first. Responses reveal the collection size, so ``plan_requests`` is called again once all its
        requests are done. Replanning reads the whole ledger, so it does not happen after every batch.
        """
        while True:
            missing_df = plan_requests().join(
                self.answers(), ["scan", "sweep", "page_offset"], "left_anti"
            )
            pending = stage(missing_df, requests=F.count("*"))
            for requests_df, count in _iter_request_batches(
                pending, ["page_offset", "scan", "sweep"], self._wave_size
            ):
                self._wave(requests_df, count)
            pending.release()
            if not pending.totals["requests"]:
                return

    def _wave(self, requests_df: DataFrame, count: int) -> None:
        endpoint = self.endpoint
        resolve_endpoint = self._narrow
        num_partitions = min(self.endpoint.max_in_flight, count)
        window = Window.partitionBy("wave")
        order = ["page_offset", "scan", F.desc("sweep")]
        page_id = (
            F.lit(self._table.version() << 24).cast("long")
            + F.row_number().over(window.orderBy(*order))
            - 1
        )
        # Round-robin pages and the much smaller boundary requests separately to balance both across tasks.
        partition_id = (
            F.row_number().over(window.orderBy(F.col("sweep") == BORDERS, *order)) - 1
        ) % num_partitions

        def fetch_pages(requests: Iterable[dict]) -> Iterator[dict[str, Any]]:
            exhausted_scans = set()
            for request in requests:
                if request["scan"] not in exhausted_scans:
                    scan_endpoint = resolve_endpoint(endpoint, request["scan"])
                    attempts = scan_endpoint.fetch_page(
                        request["page_offset"], request["page_limit"]
                    )
                    yield from ({**request, **vars(fetch)} for fetch in attempts)
                    if request["sweep"] == PAGES and attempts[-1].row_keys == []:
                        exhausted_scans.add(request["scan"])

        partitioned_df = requests_df.withColumns(
            {"page_id": page_id, "reader": partition_id}
        ).repartitionById(num_partitions, "reader")
        self._record(
            partitioned_df.sortWithinPartitions("page_id").drop("wave", "reader"),
            fetch_pages,
        )


class DocumentLedger(_Ledger):
    """Checkpoint of documents fetched individually by URL."""

    schema = pa.schema(
        {
            "href": pa.string(),
            "raw": pa.string(),
            "fetched_in": pa.int32(),
            "failure": pa.string(),
        }
    )
    rows_per_batch = 100

    def fetch(
        self, links_df: DataFrame, cards_per_task: int = DOCUMENTS_PER_TASK
    ) -> DataFrame:
        """Fetch each distinct ``href`` in ``links_df`` and return it with its JSON as ``raw`` (null if not found).

        URLs are deduplicated, so each is requested once. Each task reads a contiguous, sorted range of URLs,
        which improves block locality on a source that stores its documents by key.
        """
        endpoint = self.endpoint
        num_partitions = self.endpoint.max_in_flight

        def fetch_documents(rows: Iterable[dict]) -> Iterator[dict[str, Any]]:
            return (
                {"href": row["href"], "raw": endpoint.fetch_document(row["href"])}
                for row in rows
            )

        hrefs_df = links_df.select("href").dropna().distinct()
        pending = stage(
            hrefs_df.join(self.log(), "href", "left_anti"), requests=F.count("*")
        )
        partition_id = (
            F.ntile(num_partitions).over(Window.partitionBy("wave").orderBy("href")) - 1
        )
        for requests_df, count in _iter_request_batches(
            pending, ["href"], num_partitions * cards_per_task
        ):
            partitioned_df = requests_df.withColumn(
                "reader", partition_id
            ).repartitionById(min(num_partitions, count), "reader")
            self._record(
                partitioned_df.sortWithinPartitions("href").select("href"),
                fetch_documents,
            )
        pending.release()
        return self.log().where("href IS NOT NULL").select("href", "raw")


def _iter_request_batches(
    pending: Stage, order: Sequence[str], batch_size: int
) -> Iterator[tuple[DataFrame, int]]:
    """Split pending requests, in ``order``, into batches of up to ``batch_size`` and yield each with its row count."""
    count = pending.totals["requests"]
    if count > batch_size:
        batched_df = number_rows(pending.rows, "wave", order).withColumn(
            "wave", F.expr(f"(wave - 1) DIV {batch_size}")
        )
        staged = stage(batched_df.repartition("wave"), split_by=["wave"])
        for batch_id, offset in enumerate(range(0, count, batch_size)):
            yield staged.rows.where(F.col("wave") == batch_id), min(
                batch_size, count - offset
            )
        staged.release()
    elif count:
        yield pending.rows.coalesce(1).withColumn("wave", F.spark_partition_id()), count


def _to_spark_schema(schema: pa.Schema) -> StructType:
    return from_arrow_schema(schema, prefer_timestamp_ntz=True)
