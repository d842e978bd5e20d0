"""Checks on the API request log: per-page outcomes and scan completeness."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockframe.sources import pages
from stockframe.sources.client import DEFAULT_WAIT_SECONDS, MAX_ATTEMPTS

_HEALTH_COUNTS = {
    "requests": "true",
    "answered": "status = 200",
    "throttled": "status = 429",
    "no_answer": "status IS NULL",
    "refused": "status NOT IN (200, 429)",
    "retries": "attempt > 1",
}


def compute_retry_outcomes(
    fetches: DataFrame, max_attempts: int = MAX_ATTEMPTS
) -> DataFrame:
    """Replay the retry policy on logged responses to get each page's outcome, attempt count and wait time.

    Throttling, missing responses and unparseable bodies are retried; any other response is terminal.
    """
    classified_attempts = (
        pages.parse_responses(fetches)
        .selectExpr(
            *pages.PAGE_KEY,
            "attempt",
            "fetch_id",
            """CASE WHEN good THEN 'ok'
                WHEN status = 401 THEN 'unauthorized'
                WHEN status NOT IN (200, 429) THEN 'failed' END AS ending""",
            f"coalesce(if(status = 429, retry_after, NULL), {DEFAULT_WAIT_SECONDS}) AS wait",
            "if(good, coalesce(array_size(texts), 0), NULL) AS row_count",
        )
        .distinct()
    )
    attempt_window = Window.partitionBy(*pages.PAGE_KEY).orderBy("attempt", "fetch_id")
    return (
        classified_attempts.withColumn("turn", F.row_number().over(attempt_window))
        .where(F.col("turn") <= max_attempts)
        .groupBy(*pages.PAGE_KEY)
        .agg(
            F.expr(
                "sort_array(collect_list(struct(turn, fetch_id, ending, wait, row_count))) AS tries"
            ),
            F.expr(
                "coalesce(min(turn) FILTER (WHERE ending IS NOT NULL), max(turn)) AS attempts"
            ),
        )
        .selectExpr(
            *pages.PAGE_KEY,
            "coalesce(tries[attempts - 1].ending, 'exhausted') AS outcome",
            "attempts",
            "tries[attempts - 1].fetch_id AS fetch_id",
            "aggregate(slice(tries.wait, 1, attempts - 1), 0L, (sum, wait) -> sum + wait) AS wait_seconds",
            "tries[attempts - 1].row_count AS row_count",
        )
    )


def check_scan_completeness(fetches: DataFrame) -> DataFrame:
    """Check each scan's completeness against the total size declared by the API."""
    responses = pages.parse_responses(fetches).select(
        *pages.PAGE_KEY, "fetch_id", "good", "declared_size", "texts"
    )
    elements = pages.stage_accepted_elements(
        responses, lambda rows: pages.with_element_id(rows).drop("raw")
    ).rows
    scan_stats = elements.groupBy("run_ts", "scan_id").agg(
        F.expr("count_if(page_index < 0) AS pages_asked"),
        F.expr("count_if(page_index < 0 AND good) AS pages_accepted"),
        F.expr(
            "min_by(declared_size, if(declared_size IS NULL, NULL, page_offset)) AS declared_size"
        ),
        F.expr(
            "coalesce(min(declared_size) < max(declared_size), false) AS size_changed"
        ),
        F.expr("count_if(page_index >= 0) AS rows_received"),
        F.expr("count(DISTINCT id) AS distinct_ids"),
    )
    is_complete = "pages_asked = pages_accepted AND NOT size_changed AND distinct_ids <=> declared_size"
    return scan_stats.withColumn("complete", F.expr(is_complete))


def find_missing_pages(receipts: DataFrame) -> DataFrame:
    """Find pages with no accepted fetch, using the per-page receipts from ``pages.explode_page_elements``.

    To detect interrupted scans, a page that was never requested also counts as missing if it is the
    first page of a scan or if the previous page indicates that more rows follow.
    """
    requested_page = F.expr("struct(page_offset, good AS accepted)")
    first_page = F.expr("struct(0L AS page_offset, false AS accepted)")
    next_page = F.when(
        F.expr("page_offset + page_limit < declared_size"),
        F.expr("struct(page_offset + page_limit AS page_offset, false AS accepted)"),
    )
    expected_pages = F.inline(
        F.array_compact(F.array(requested_page, first_page, next_page))
    )
    return (
        receipts.select("run_ts", "scan_id", expected_pages)
        .groupBy(*pages.PAGE_KEY)
        .agg(F.expr("any(accepted) AS accepted"))
        .where("NOT accepted")
        .select(*pages.PAGE_KEY)
    )


def aggregate_fetches_by_minute(fetches: DataFrame) -> DataFrame:
    """Aggregate already deduplicated fetches into mergeable counts and latency metrics per run and minute."""
    minute = F.expr("to_timestamp_ntz(left(string(requested_at), 16)) AS minute_start")
    return fetches.groupBy("run_ts", minute).agg(
        *(
            F.expr(f"count_if({condition}) AS {name}")
            for name, condition in _HEALTH_COUNTS.items()
        ),
        F.expr("sum(elapsed_ms) AS total_elapsed_ms"),
        F.expr("max(elapsed_ms) AS max_elapsed_ms"),
    )


def summarize_fetch_health(totals: DataFrame) -> DataFrame:
    """Merge ``aggregate_fetches_by_minute`` output into requests, throttling, failures and latency per minute."""
    return totals.groupBy("minute_start").agg(
        *(F.sum(name).alias(name) for name in _HEALTH_COUNTS),
        F.expr("sum(total_elapsed_ms) / sum(requests) AS mean_elapsed_ms"),
        F.expr("max(max_elapsed_ms) AS max_elapsed_ms"),
    )
