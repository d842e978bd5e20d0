"""Limit/offset pagination that returns each row present throughout a scan exactly once.

The API has no snapshot isolation: an insert or delete during a scan shifts all later pages, and the declared
size may not reflect it. Each page boundary is therefore validated with a small request that spans it. When a
check fails, the range around the gap is refetched in overlapping pages, with a wider radius on each attempt,
until ``operators.borders`` finds a contiguous page chain from the first row to the last.

Rows are identified by ``id``, falling back to their URL or content. Rows present throughout the scan keep
their relative order; a moved row is treated as a delete plus an insert. If the initial pass saw it at both
positions, both are refetched so that it is returned only from its new position.

A row that moves from an unread page to one already read is seen at neither position. With ``Endpoint.look_backs``,
a scan that detected a change sends a cheap single-row probe for every page and refetches wherever the row count
between two probes has changed. Such a row can still be missed if its new page lost another row in the
meantime, or if it moves during the final look-back.
"""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockframe.operators import borders
from stockframe.operators.borders import BORDERS, PAGES
from stockframe.operators.relational import measured, lookup_staged, union_aligned
from stockframe.sources.client import ScanError
from stockframe.sources.ledger import PageLedger
from stockframe.storage import Stage, stage

MAX_SWEEPS = 8
# A page needs two rows of overlap with the previous page, and a third to make progress.
_MIN_REREAD_SIZE = 3
_EXTENT_EXPR = "max(coalesce(declared_size, if(size(row_keys) > 0, page_offset + size(row_keys), 0))) AS extent"
_SEGMENT_COLUMNS = ["first_index", "last_index", "first_position"]

logger = logging.getLogger(__name__)


def read_pages_once(
    ledger: PageLedger, scans: DataFrame, or_resized: bool = False
) -> Stage:
    """Fetch each distinct ``scan``, validate its page boundaries, and stage the shifted scans with size metrics."""
    ledger.fetch(partial(_build_initial_requests, ledger, scans))
    shifted_scans = borders.find_shifted_scans(
        ledger.answers(), ledger.endpoint.border_rows
    )
    if or_resized:
        shifted_scans = shifted_scans.union(
            borders.find_resized_scans(ledger.answers())
        ).distinct()
    return measured(shifted_scans.join(scans, "scan", "left_semi"))


def read_collections(
    ledger: PageLedger, scans: DataFrame, max_sweeps: int = MAX_SWEEPS
) -> DataFrame:
    """Return the response segments that make up each distinct ``scan``. Raise ``ScanError`` if a gap remains.

    A segment covers rows ``first_index`` to ``last_index`` of its ``body`` and starts at ``first_position``.
    """
    shifted_scans = read_pages_once(
        ledger, scans, or_resized=ledger.endpoint.look_backs > 0
    )
    full_page_bounds = dict(
        zip(_SEGMENT_COLUMNS, [F.lit(0), F.size("row_keys") - 1, F.col("page_offset")])
    )
    segments = (
        ledger.answers().where(F.col("sweep") == PAGES).withColumns(full_page_bounds)
    )
    if ledger.start > 1:
        # After a restart, the ledger may also hold other scans requested earlier.
        segments = lookup_staged(
            segments, measured(scans.select("scan")), "scan", "left_semi"
        )
    if shifted_scans.totals["bytes"]:
        page_chain = _close_gaps(ledger, shifted_scans, max_sweeps)
        for _ in range(ledger.endpoint.look_backs):
            if not _refetch_changed_ranges(ledger, shifted_scans, page_chain):
                break
            page_chain.release()
            page_chain = _close_gaps(ledger, shifted_scans, max_sweeps)
        repaired_segments = lookup_staged(
            ledger.answers(), page_chain, "page_id", "inner"
        )
        segments = lookup_staged(
            segments, shifted_scans, "scan", "left_anti"
        ).unionByName(repaired_segments)
    return segments.select(
        "scan", "page_offset", "fetched_in", "status", "body", *_SEGMENT_COLUMNS
    )


def _build_initial_requests(ledger: PageLedger, scans: DataFrame) -> DataFrame:
    """Build the page and boundary requests for each scan, up to the extent known from its responses.

    Without a declared size, request up to twice the known length, and one page past the apparent end.
    """
    page_size = ledger.endpoint.page_size
    margin = ledger.endpoint.border_rows
    max_offset_expr = f"""coalesce(min(if(at_end, page_offset + if(declared_size IS NULL, {page_size}, 0), NULL)),
                         max_by(coalesce(declared_size - 1, 2 * page_offset + {page_size}), page_offset), 0) AS reach"""
    requests_expr = f"stack(2, {PAGES}, border, {page_size}, {BORDERS}, border - {margin}, {2 * margin})"
    return (
        union_aligned(
            scans.selectExpr("scan", "true AS wanted"),
            ledger.answers().where(F.col("sweep") == PAGES),
        )
        .groupBy("scan")
        .agg(F.expr(max_offset_expr), F.expr("any(wanted) AS wanted"))
        .where("wanted")
        .selectExpr("scan", f"explode(sequence(0L, reach, {page_size}L)) AS border")
        .selectExpr("scan", f"{requests_expr} AS (sweep, page_offset, page_limit)")
        .where("page_offset >= 0")
    )


def _close_gaps(ledger: PageLedger, shifted_scans: Stage, max_sweeps: int) -> Stage:
    """Refetch until ``shifted_scans`` have no gaps, and return their page chains, staged with size metrics."""
    limit = max(ledger.endpoint.page_size, _MIN_REREAD_SIZE)
    for attempt in range(max_sweeps + 1):
        responses = _get_routable_responses(ledger, shifted_scans)
        page_chain = borders.build_page_chain(responses)
        offsets = borders.find_refetch_offsets(responses, page_chain.rows, limit)
        requests = stage(
            _build_reread_requests(responses, offsets, limit, limit * 3**attempt // 2),
            pages=F.count("*"),
        )
        if not requests.totals["pages"]:
            segments = measured(
                page_chain.rows.where("first_position IS NOT NULL").select(
                    "page_id", *_SEGMENT_COLUMNS
                )
            )
            page_chain.release()
            return segments
        if attempt < max_sweeps:
            logger.info(
                "%s changed while it was read; asking for %d pages.",
                ledger.endpoint.name,
                requests.totals["pages"],
            )
            ledger.fetch(partial(requests.rows.select, "*"))
        page_chain.release()
        requests.release()
    raise ScanError(
        f"The pages of {ledger.endpoint.name} still leave rows out after {max_sweeps} further readings."
    )


def _refetch_changed_ranges(
    ledger: PageLedger, shifted_scans: Stage, page_chain: Stage
) -> bool:
    """Refetch the ranges of ``shifted_scans`` that changed after being read. Return whether any had changed."""
    limit = max(ledger.endpoint.page_size, _MIN_REREAD_SIZE)
    # Probes from before a restart are stale, so each look-back gets its own sweep number.
    sweep = min(ledger.answers().agg(F.min("sweep")).first()[0], BORDERS) - 1
    responses = _get_routable_responses(ledger, shifted_scans)
    probe_exprs = [
        f"{sweep} AS sweep",
        f"explode(sequence(0L, extent, {limit}L)) AS page_offset",
        "1 AS page_limit",
    ]
    ledger.fetch(
        partial(
            responses.groupBy("scan").agg(F.expr(_EXTENT_EXPR)).selectExpr,
            "scan",
            *probe_exprs,
        )
    )
    probes = ledger.answers().drop("body").where(F.col("sweep") == sweep)
    offsets = borders.find_drifted_offsets(
        lookup_staged(responses, page_chain, "page_id", "inner"), probes, limit
    )
    requests = stage(
        _build_reread_requests(
            responses, offsets, limit, limit // 2 + _MIN_REREAD_SIZE
        ),
        pages=F.count("*"),
    )
    if page_count := requests.totals["pages"]:
        logger.info(
            "%s changed behind the readers; asking for %d pages.",
            ledger.endpoint.name,
            page_count,
        )
        ledger.fetch(partial(requests.rows.select, "*"))
    requests.release()
    return page_count > 0


def _get_routable_responses(ledger: PageLedger, shifted_scans: Stage) -> DataFrame:
    """Return the responses for ``shifted_scans`` without bodies, excluding probes: one row cannot link pages."""
    return lookup_staged(
        ledger.answers().where(F.col("sweep") >= BORDERS).drop("body"),
        shifted_scans,
        "scan",
        "left_semi",
    )


def _build_reread_requests(
    responses: DataFrame, offsets: DataFrame, limit: int, radius: int
) -> DataFrame:
    """Build the next sweep: all pages within ``radius`` rows of an offset, widened by the spread in declared size.

    Adjacent pages overlap by a quarter page. Alternate sweeps are shifted by half a stride to span their boundaries.
    """
    stride = limit - max(limit // 4, 2)
    extents = responses.groupBy("scan").agg(
        F.expr("max(sweep) + 1 AS sweep"),
        F.expr(
            f"{radius} + coalesce(max(declared_size) - min(declared_size), 0) AS radius"
        ),
        F.expr(_EXTENT_EXPR),
    )
    offset_ranges = offsets.groupBy("scan", F.expr(f"spot DIV {stride}")).agg(
        F.expr("min(spot) low"), F.expr("max(spot) high")
    )
    shift = f"(sweep + 1) % 2 * {stride // 2}"
    start = f"greatest(least(low, extent) - radius, 0) + {shift}"
    end = f"least(high + radius, extent) + {shift}"
    return (
        offset_ranges.join(extents, "scan")
        .selectExpr(
            "scan",
            "sweep",
            f"explode(sequence(({start}) DIV {stride}, ({end}) DIV {stride})) AS step",
        )
        .selectExpr(
            "scan",
            "sweep",
            f"greatest(step * {stride} - {shift}, 0) page_offset",
            f"{limit} page_limit",
        )
        .distinct()
    )
