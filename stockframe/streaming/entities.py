"""Streaming replication of ERP entities from document dumps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockframe.operators.entities import identify_documents, latest_versions
from stockframe.operators.relational import split_rejects
from stockframe.sinks.incremental import UpsertTable
from stockframe.storage import run_in_parallel
from stockframe.streaming.base import StreamJob


class EntityMirror(StreamJob):
    """Keeps only the most recently updated version of each entity, regardless of arrival order."""

    source = "entity_docs"

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        self.entities = UpsertTable(spark, f"{output_dir}/entities", latest_versions)
        self.quarantine = UpsertTable(
            spark, f"{output_dir}/quarantine", DataFrame.distinct
        )

    def process(self, batch_df: DataFrame) -> None:
        parsed_docs = identify_documents(batch_df).persist()
        valid_docs, rejected_docs = split_rejects(parsed_docs)
        try:
            run_in_parallel(
                self.spark,
                [
                    lambda: self.entities.upsert(valid_docs),
                    lambda: self.quarantine.upsert(rejected_docs),
                ],
            )
        finally:
            parsed_docs.unpersist()

    def result(self) -> DataFrame | None:
        return self.entities.read()

    def rejects(self) -> DataFrame | None:
        """Return the documents that are malformed or have no id, with their ``reject_reason``."""
        return self.quarantine.read()
