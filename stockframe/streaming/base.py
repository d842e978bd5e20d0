"""Base class for streaming jobs: a file source, a checkpoint and a micro-batch handler."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from stockframe.schemas import TABLES
from stockframe.session import temporary_settings


class StreamJob(ABC):
    """A job that streams incoming files of the ``source`` table and stores all its state in ``output_dir``.

    Spark does not prune the columns of a micro-batch, so the columns in ``ignores`` are dropped up front.
    """

    source: str
    ignores: Sequence[str] = ()
    settings: Mapping[str, str] = {}

    def __init__(self, spark: SparkSession, output_dir: str):
        self.spark = spark
        self.output_dir = output_dir

    @abstractmethod
    def process(self, batch_df: DataFrame) -> None:
        """Process one micro-batch. Must be idempotent, both on a full replay and on a retry after failure."""

    @abstractmethod
    def result(self) -> DataFrame | None:
        """Return the stored table as of the latest batch, or ``None`` before the first."""

    def start(
        self,
        input_dir: str,
        file_format: str = "parquet",
        interval: str | None = None,
        max_files_per_batch: int | None = None,
    ) -> StreamingQuery:
        """Start streaming from ``input_dir``, resuming from the checkpoint.

        With a trigger ``interval`` such as ``"1 minute"`` the query keeps running. Without one it stops
        after processing the files currently available.
        """
        reader = self.spark.readStream.schema(TABLES[self.source]).format(file_format)
        if max_files_per_batch:
            reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        with temporary_settings(self.spark, self.settings):
            return (
                reader.load(input_dir, recursiveFileLookup=True, mode="FAILFAST")
                .drop(*self.ignores)
                .writeStream.foreachBatch(lambda batch_df, _: self.process(batch_df))
                .option("checkpointLocation", f"{self.output_dir}/checkpoint")
                .trigger(**trigger)
                .start()
            )
