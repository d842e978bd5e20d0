"""One-off exports. Each creates a dataset under a new name, unless the input is empty."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from stockframe.sinks.formats import create_reader, create_writer
from stockframe.storage import Files


def build_export_name(prefix: str, timestamp: datetime) -> str:
    """``<prefix>_2025-01-31_09-05-00``."""
    return f"{prefix}_{timestamp:%Y-%m-%d_%H-%M-%S}"


def export_table(
    df: DataFrame,
    root: str,
    name: str,
    file_format: str = "parquet",
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Write ``df`` to ``root/name`` and return the dataset read back from storage.

    Data is written to a staging directory, which is renamed only if the write completes and is
    non-empty. If the export already exists, it is left intact and ``FileExistsError`` is raised.
    The output is partitioned by the ``partition_by`` columns in a single job.
    """
    spark = df.sparkSession
    files = Files(spark, root)
    if files.exists(name):
        raise FileExistsError(files.path(name))
    staging_dir = files.reserve("_draft")
    observation = Observation()
    try:
        observed_df = df.observe(observation, F.expr("count(*) AS rows"))
        create_writer(observed_df, file_format).partitionBy(*partition_by).save(
            files.path(staging_dir)
        )
        if not observation.get["rows"]:
            return df.limit(0)
        files.reveal(staging_dir, name)
    finally:
        files.discard(staging_dir)
    exported_df = create_reader(spark, df.schema, file_format).load(files.path(name))
    return exported_df.select(*df.columns) if partition_by else exported_df
