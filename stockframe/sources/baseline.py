"""Read and validate a baseline CSV of code and stock, which may have been edited manually."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockframe.layout import HEADERS
from stockframe.storage import Files

BASELINE_COLUMNS = ["code", "stock"]
HEADER_LINE = ",".join(HEADERS[name] for name in BASELINE_COLUMNS)

_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^",]*+'
_DECIMAL_PATTERN = r"(?:-?[0-9]++(?:\.[0-9]++)?)?"
_VALID_LINE_PATTERN = (
    rf'\A({_FIELD_PATTERN}),("{_DECIMAL_PATTERN}"|{_DECIMAL_PATTERN})\z'
)


def _extract_field(group_index: int) -> Column:
    raw_field = F.regexp_extract("line", _VALID_LINE_PATTERN, group_index)
    unquoted = F.replace(
        F.regexp_replace(raw_field, r'\A"|"\z', ""), F.lit('""'), F.lit('"')
    )
    return F.nullif(unquoted, F.lit(""))


def check_baseline_lines(lines_df: DataFrame) -> DataFrame:
    """Add ``status`` (header, valid or malformed), ``code`` and ``stock`` to each ``line``.

    Spark's CSV reader is permissive about stray quotes and decimal commas. A misparsed baseline
    value would be reported as a false change, so lines are validated against a strict grammar instead.
    """
    line = F.col("line")
    status = (
        F.when(line == HEADER_LINE, "header")
        .when(line.rlike(_VALID_LINE_PATTERN), "valid")
        .otherwise("malformed")
    )
    return lines_df.withColumns(
        {
            "status": status,
            "code": _extract_field(1),
            "stock": _extract_field(2).cast("double"),
        }
    )


def read_baseline_file(spark: SparkSession, path: str) -> DataFrame | None:
    """Read and validate a baseline file or directory. Return ``None`` if it does not exist (first run)."""
    if not Files(spark, path).exists():
        return None
    return check_baseline_lines(spark.read.text(path).toDF("line"))


def get_baseline_entries(validated_df: DataFrame) -> DataFrame:
    return validated_df.where("status = 'valid'").select(*BASELINE_COLUMNS)


def get_malformed_lines(validated_df: DataFrame) -> DataFrame:
    return validated_df.where("status = 'malformed'").drop("status", *BASELINE_COLUMNS)
