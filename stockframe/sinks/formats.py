"""File format options that guarantee lossless round trips for text."""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

_OPTIONS = {
    "parquet": {},
    "json": {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"},
    "csv": {
        "header": "true",
        "escape": '"',
        "lineSep": "\n",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        # Values may contain line breaks. Multiline CSV files are not splittable, so cap the records per file.
        "multiLine": "true",
        "maxRecordsPerFile": "1000000",
    },
}
FORMATS = tuple(_OPTIONS)


def create_writer(df: DataFrame, file_format: str) -> DataFrameWriter:
    return df.write.format(file_format).options(**_OPTIONS[file_format])


def create_reader(
    spark: SparkSession, schema: StructType, file_format: str
) -> DataFrameReader:
    return (
        spark.read.schema(schema).format(file_format).options(**_OPTIONS[file_format])
    )
