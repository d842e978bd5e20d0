"""Publish a report as a named SQL table."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from stockframe.sinks.parts import ManifestTable
from stockframe.storage import Files


def point_table_at(spark: SparkSession, table: str, location: str) -> DataFrame:
    """Register ``table`` as an external table over a fully written Parquet directory and return it.

    Only the catalog entry is updated, atomically unless the schema changed. No files are deleted.
    A managed table of the same name is therefore rejected: dropping it would delete its files.
    """
    # The catalog would resolve a relative path against the warehouse directory.
    location = Files(spark, location).absolute_root()
    schema = spark.read.parquet(location).schema
    if spark.catalog.tableExists(table):
        table_type = spark.catalog.getTable(table).tableType
        if table_type != "EXTERNAL":
            raise ValueError(
                f"Cannot replace {table}: it is {table_type}, not an external table."
            )
        if spark.table(table).schema == schema:
            spark.sql(
                "ALTER TABLE IDENTIFIER(?) SET LOCATION ?", args=[table, location]
            )
            spark.catalog.refreshTable(table)
            return spark.table(table)
        spark.sql("DROP TABLE IDENTIFIER(?)", args=[table])
    return spark.catalog.createTable(
        table, path=location, source="parquet", schema=schema
    )


def replace_table(df: DataFrame, table: str, root: str) -> DataFrame:
    """Replace the data and schema of ``table``, updating the catalog only after the write succeeds."""
    manifest = ManifestTable(df.sparkSession, root)
    part_name = f"rows-{manifest.version():010d}"
    manifest.put(part_name, df, drop=manifest.names()[:-1])
    return point_table_at(df.sparkSession, table, manifest.location(part_name))


def replace_database_table(
    df: DataFrame,
    table: str,
    url: str,
    properties: Mapping[str, str] | None = None,
    connections: int = 8,
) -> None:
    """Overwrite a table in an external database over JDBC, with at most ``connections`` concurrent writers."""
    writer = df.write.option("numPartitions", connections)
    writer.jdbc(url, table, mode="overwrite", properties=dict(properties or {}))
