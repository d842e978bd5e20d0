"""Streaming jobs over stock rows: latest stock, the enriched report and stock-out alerts."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockframe.functions.links import HREF, strip_query_string
from stockframe.operators.probing import ROWS_PER_ZONE, ZonedLookupTable
from stockframe.operators.relational import last_per_key, lookup
from stockframe.operators.stock import get_latest_item_details, build_stock_report
from stockframe.operators.stock_history import flag_zero_crossings
from stockframe.sinks.incremental import RunLog, UpsertTable
from stockframe.streaming.base import StreamJob

ITEM_BUCKETS = 4096


def _with_item_key(stock_rows: DataFrame) -> DataFrame:
    return stock_rows.withColumn("item", strip_query_string(HREF)).where(
        "item IS NOT NULL"
    )


def _latest_per_item(rows: DataFrame) -> DataFrame:
    latest_expr = "max_by(struct(run_ts, row_id, code, name, stock), struct(run_ts, row_id)) AS latest"
    merged = rows.groupBy("item").agg(
        F.expr(latest_expr), F.expr("min(first_run_ts) AS first_run_ts")
    )
    return merged.select("item", "latest.*", "first_run_ts")


class LatestStock(StreamJob):
    """Maintains each item's latest known stock. A late-arriving older row only updates ``first_run_ts``."""

    source = "stock_rows"
    ignores = ("landed_at", "folder", "stock_days")

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        self.table = UpsertTable(spark, f"{output_dir}/latest", _latest_per_item)

    def process(self, batch_df: DataFrame) -> None:
        self.table.upsert(
            _with_item_key(batch_df).selectExpr(
                "item",
                "run_ts",
                "row_id",
                "code",
                "name",
                "coalesce(stock, 0) AS stock",
                "run_ts AS first_run_ts",
            )
        )

    def result(self) -> DataFrame | None:
        return self.table.read()


class StockReport(StreamJob):
    """Appends each stock row once, enriched with item category and prices, to a report partitioned by run.

    Duplicate rows share the same run, so a batch is deduplicated only against the runs it contains.
    Item details are pruned to the zones containing the batch's items, so few unrelated rows reach the join.
    """

    source = "stock_rows"

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        item_details: DataFrame,
        rows_per_zone: int = ROWS_PER_ZONE,
    ):
        super().__init__(spark, output_dir)
        self.cards = ZonedLookupTable(
            get_latest_item_details(item_details), "item", rows_per_zone
        )
        self.log = RunLog(spark, f"{output_dir}/report")

    def process(self, batch_df: DataFrame) -> None:
        item_details = self.cards.candidates(_with_item_key(batch_df))
        processed_rows = self.log.read(
            "report", "rejects", runs_of=batch_df, id_column="row_id"
        )
        if processed_rows is not None:
            batch_df = lookup(
                batch_df, processed_rows.select("row_id"), "row_id", "left_anti"
            )
        kind_expr = F.expr("if(reject_reason IS NULL, 'report', 'rejects')")
        self.log.append(
            build_stock_report(batch_df, item_details).withColumn("kind", kind_expr)
        )

    def result(self) -> DataFrame | None:
        report = self.log.read("report")
        return None if report is None else report.drop("kind", "reject_reason")

    def rejects(self) -> DataFrame | None:
        """Return the rows with no href or no matching item details, with their ``reject_reason``."""
        return self.log.read("rejects")


class StockoutAlerts(StreamJob):
    """Emits an alert when an item goes out of stock or is restocked, and corrects alerts for late rows.

    Alerts for the items in a batch are recomputed from their stored readings and fully replace
    those items' previous alerts, which retracts any that are no longer valid. Readings are
    sorted by item hash bucket, so a batch reads only its own buckets.
    """

    source = "stock_rows"
    ignores = ("landed_at", "name", "code", "folder", "stock_days")

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        self.readings = UpsertTable(
            spark,
            f"{output_dir}/readings",
            partial(last_per_key, keys=["item", "run_ts"]),
            sorted_by="bucket",
        )
        self.alerts = UpsertTable(
            spark,
            f"{output_dir}/alerts",
            partial(last_per_key, keys="item", order="revision"),
        )

    def process(self, batch_df: DataFrame) -> None:
        bucket = F.pmod(F.xxhash64("item"), ITEM_BUCKETS).alias("bucket")
        new_readings = _with_item_key(batch_df).select(
            "item", "run_ts", "row_id", "stock", bucket
        )
        self.readings.upsert(new_readings)
        affected_items = new_readings.select("item").distinct()
        bucket_ids = (
            ", ".join(map(str, new_readings.agg(F.collect_set("bucket")).first()[0]))
            or "NULL"
        )
        # Deltas hold one row per item and run, so there is no key skew, and all steps reuse one shuffle.
        readings = self.readings.read(
            lambda deltas: deltas.where(f"bucket IN ({bucket_ids})")
            .join(affected_items, "item", "semi")
            .repartition("item")
        )
        crossings = flag_zero_crossings(readings)
        alert = F.when(F.isnotnull("alert"), F.struct(*crossings.drop("item").columns))
        alerts_by_item = crossings.groupBy("item").agg(
            F.collect_list(alert).alias("alerts")
        )
        self.alerts.upsert(
            alerts_by_item.withColumn("revision", F.lit(self.readings.table.version()))
        )

    def result(self) -> DataFrame | None:
        alerts_by_item = self.alerts.read()
        return (
            None
            if alerts_by_item is None
            else alerts_by_item.select("item", F.inline("alerts"))
        )
