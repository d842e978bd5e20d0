"""Storage for one snapshot per run, retaining either the full history or only the latest runs."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockframe.functions.times import time_literal
from stockframe.layout import with_headers
from stockframe.sinks.parts import ManifestTable
from stockframe.sources.baseline import BASELINE_COLUMNS

_SHEET_FORMAT = "Export_%Y%m%d_%H%M%S"


def sheet_name(run_ts: datetime | str) -> str:
    """Return a run's snapshot name: its sheet label, followed by microseconds if non-zero."""
    if isinstance(run_ts, str):
        run_ts = datetime.fromisoformat(run_ts)
    return run_ts.strftime(_SHEET_FORMAT + (".%f" if run_ts.microsecond else ""))


def parse_run_time(name: str) -> datetime:
    return datetime.strptime(name, _SHEET_FORMAT + (".%f" if "." in name else ""))


class SnapshotStore:
    """Snapshots indexed by run time. ``keep`` retains only the latest N runs."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        keep: int | None = None,
        file_format: str = "parquet",
    ):
        if keep is not None and keep < 1:
            raise ValueError("A store keeps at least one snapshot.")
        self.table = ManifestTable(spark, root, file_format)
        self.keep = keep

    def runs(self) -> list[datetime]:
        """Return the stored run timestamps, oldest first."""
        return [parse_run_time(name) for name in self.table.names()]

    def publish(self, run_ts: datetime, df: DataFrame) -> bool:
        """Add or replace a run's snapshot. Expired snapshots are dropped only after the write completes.

        Return ``False`` without writing if a late-arriving run is too old to be retained.
        """
        if run_ts in (expired_runs := self.expired_by(run_ts)):
            return False
        self.table.put(sheet_name(run_ts), df, drop=map(sheet_name, expired_runs))
        return True

    def expired_by(self, run_ts: datetime) -> list[datetime]:
        """Return the runs that would expire if ``run_ts`` were added, possibly including ``run_ts`` itself."""
        return sorted({*self.runs(), run_ts})[: -self.keep] if self.keep else []

    def backfill(
        self, df: DataFrame, at_least: Iterable[datetime] = ()
    ) -> list[datetime]:
        """Add or replace the snapshots for all runs in ``df`` in a single job, and return their timestamps.

        Runs in ``at_least`` that have no rows are written as empty snapshots.
        """
        if self.keep:
            raise ValueError("Only a store that keeps every run can be backfilled.")
        names = self.table.put_split(
            df, ["run_ts"], sheet_name, map(sheet_name, at_least)
        )
        return [parse_run_time(name) for name in names]

    def location(self, run_ts: datetime) -> str:
        return self.table.location(sheet_name(run_ts))

    def read(self, runs: Iterable[datetime] | None = None) -> DataFrame | None:
        """Read the snapshots for ``runs`` (default: all). Return ``None`` if the store has never been written."""
        return self.table.read(None if runs is None else map(sheet_name, runs))

    def latest(
        self, count: int = 1, before: datetime = datetime.max
    ) -> DataFrame | None:
        """Return the latest ``count`` snapshots older than ``before``, or ``None`` if there are none."""
        runs = [run for run in self.runs() if run < before][-count:]
        return self.read(runs) if runs else None

    def current_and_previous(self) -> DataFrame | None:
        """Return the two latest snapshots, labelled as current or previous in the ``slot`` column."""
        runs = self.runs()[-2:]
        if not runs:
            return None
        is_current = F.col("run_ts") == time_literal(runs[-1])
        return self.read(runs).withColumn(
            "slot", F.when(is_current, "current").otherwise("previous")
        )


class BaselineStore:
    """A CSV store of each run's codes and stock levels, used as the baseline for the next run.

    The previous baseline is also retained, so reprocessing the latest run compares against the
    same baseline as the first attempt. ``initial`` is the fallback when no earlier baseline is stored.
    """

    def __init__(
        self, spark: SparkSession, root: str, initial: DataFrame | None = None
    ):
        self.snapshots = SnapshotStore(spark, root, keep=2, file_format="csv")
        self.initial = initial

    def save(self, run_ts: datetime, report: DataFrame) -> None:
        self.snapshots.publish(
            run_ts, with_headers(report.select("code", _format_plain_number("stock")))
        )

    def latest_run(self) -> datetime | None:
        return max(self.snapshots.runs(), default=None)

    def load(self, before: datetime = datetime.max) -> DataFrame | None:
        """Return the latest baseline older than ``before``, falling back to ``initial``, which may be ``None``."""
        baseline = self.snapshots.latest(before=before)
        if baseline is None:
            return self.initial
        return baseline.toDF(*BASELINE_COLUMNS).withColumn(
            "stock", F.col("stock").cast("double")
        )


def _format_plain_number(column: str) -> Column:
    """Format a double without scientific notation, which baseline files disallow, unless precision would be lost."""
    as_string = F.col(column).cast("string")
    as_decimal = F.col(column).try_cast("decimal(38,18)")
    use_decimal = as_string.contains("E") & (as_decimal.cast("double") == F.col(column))
    return (
        F.when(use_decimal, as_decimal.cast("string"))
        .otherwise(as_string)
        .alias(column)
    )
