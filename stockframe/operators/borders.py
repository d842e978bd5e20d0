"""Reassemble a paginated list that changed while its pages were being fetched.

Each response is a point-in-time slice of the list. If row b directly follows row a in a response, no row that
existed throughout the scan lies between them. A chain of such adjacent rows from the head of the list to its
end therefore visits each of those rows exactly once, regardless of the reported offsets and sizes.

Each response has a ``scan``, a ``page_id`` that increases over time, ``sweep``, ``page_offset``, ``page_limit``,
``declared_size``, ``row_keys`` and an ``at_end`` flag. Response bodies are not needed here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockframe.operators.relational import lookup, union_aligned
from stockframe.storage import Stage, stage

# Sweep numbers of the regular pages and of the small probes spanning each page boundary. Refetches count up
# from 1, and rounds of single-row drift probes count down from -2.
PAGES, BORDERS = 0, -1


def find_shifted_scans(responses: DataFrame, border_rows: int) -> DataFrame:
    """Return each ``scan`` with consecutive pages that their boundary probe does not confirm as contiguous."""
    pages = responses.where(F.col("sweep") == PAGES)
    page_tails = pages.where("NOT at_end").selectExpr(
        "scan",
        "page_offset + page_limit AS border",
        f"slice(row_keys, -{border_rows}, {border_rows}) AS before",
    )
    page_heads = pages.where("page_offset > 0").selectExpr(
        "scan", "page_offset AS border", f"slice(row_keys, 1, {border_rows}) AS after"
    )
    probes = responses.where(F.col("sweep") == BORDERS).selectExpr(
        "scan", f"page_offset + {border_rows} AS border", "row_keys AS across"
    )
    is_valid = """CASE WHEN max(before) IS NULL THEN coalesce(array_size(max(after)), 0) = 0
                    ELSE max(across) <=> concat(max(before), max(after)) END"""
    borders = (
        union_aligned(page_tails, page_heads, probes)
        .groupBy("scan", "border")
        .agg(F.expr(is_valid).alias("sound"))
    )
    return borders.where("NOT sound").select("scan").distinct()


def find_resized_scans(responses: DataFrame) -> DataFrame:
    """Return each ``scan`` whose declared size varied. Boundary checks can miss this if a moved row offsets it."""
    sizes = responses.groupBy("scan").agg(
        F.expr("min(declared_size) != max(declared_size) AS varied")
    )
    return sizes.where("varied").select("scan")


def build_page_chain(responses: DataFrame) -> Stage:
    """Split responses into linked segments, each covering ``first_index`` to ``last_index`` of one ``page_id``.

    Segments reachable from the head have a ``first_position`` in the full list. A segment either links to the
    ``next`` one, ``finishes`` the list, or stops at a gap near ``last_offset``.
    """
    segments = stage(_build_segments(responses))
    chain = _propagate_positions(segments.rows)
    segments.release()
    return chain


def find_refetch_offsets(
    responses: DataFrame, segments: DataFrame, page_size: int
) -> DataFrame:
    """Return each ``scan`` and offset (``spot``) around which the list must be refetched.

    For an incomplete chain, these are all the gaps. For a complete chain, they are adjacent rows that were fetched
    but skipped, unless a later sweep has covered them: such rows were either deleted or bypassed by an incorrect
    link at rows that moved. A single skipped row is treated as a routine delete, insert or move.
    Offsets where the initial read returned a row that the chain visits twice are also included: refetching
    distinguishes a moved row from a true duplicate.
    """
    reachable = segments.where("first_position IS NOT NULL")
    last_offset = F.expr("max_by(last_offset, first_position) AS spot")
    scan_status = reachable.groupBy("scan").agg(
        F.bool_or("finishes").alias("arrives"), last_offset
    )
    incomplete = scan_status.where("NOT arrives").drop("arrives")
    gaps = segments.where("next IS NULL AND NOT finishes").selectExpr(
        "scan", "last_offset AS spot"
    )

    # A segment starts on the last row of the previous segment, so only steps after the first add rows.
    visited = reachable.selectExpr(
        "posexplode(sequence(place, place + length)) AS (step, place)"
    )
    fetched = (
        _explode_response_rows(responses)
        .where("index >= 0")
        .join(visited, "place", "left")
    )
    duplicate_keys = (
        fetched.where("step > 0").groupBy("scan", "key").count().where("count > 1")
    )
    duplicates = lookup(
        fetched.where(f"step > 0 AND sweep <= {PAGES}"),
        duplicate_keys,
        ["scan", "key"],
        "left_semi",
    )
    skipped = (
        fetched.groupBy("scan", "key")
        .agg(
            F.count("step").alias("passes"),
            F.expr("max_by(struct(previous, sweep, spot), place) AS last"),
        )
        .where("passes = 0")
        .select("scan", "key", "last.*")
    )
    adjacent_skipped = skipped.join(
        skipped.selectExpr("scan", "key AS previous"), ["scan", "previous"], "left_semi"
    )
    refetched_ranges = responses.where("sweep > 0").selectExpr(
        "scan AS looked_at",
        "sweep AS later",
        "page_offset AS low",
        "page_offset + page_limit - 1 AS high",
        f"explode(sequence(page_offset DIV {page_size}, (page_offset + page_limit - 1) DIV {page_size})) AS cell",
    )
    is_covered = F.expr(
        f"scan = looked_at AND spot DIV {page_size} = cell AND spot BETWEEN low AND high AND sweep < later"
    )
    candidates = union_aligned(
        *(df.select("scan", "sweep", "spot") for df in (adjacent_skipped, duplicates))
    )
    pending = candidates.join(refetched_ranges, is_covered, "left_anti").select(
        "scan", "spot"
    )
    return union_aligned(
        incomplete,
        gaps.join(incomplete, "scan", "left_semi"),
        lookup(pending, incomplete, "scan", "left_anti"),
    )


def find_drifted_offsets(
    segments: DataFrame, probes: DataFrame, step: int
) -> DataFrame:
    """Return the ``scan`` and midpoint (``spot``) of each ``step``-row interval that may have gained or lost rows.

    ``segments`` are the chain's segments joined to their responses. ``probes`` are later single-row responses at
    every multiple of ``step``. A probed row's drift is its current offset minus its position in the chain; the
    drift at the end of the list is the change in size. An interval with equal drift at both ends has kept its row
    count. Drift is unknown for a row that the chain lacks or visits twice, and at the end of a list of unknown
    size, so the adjacent intervals are also returned.
    """
    chain_rows = segments.selectExpr(
        "scan",
        "first_position",
        "posexplode(slice(row_keys, first_index + 1, last_index - first_index + 1)) AS (nth, key)",
    )
    positions = chain_rows.groupBy("scan", "key").agg(
        F.expr("if(count(*) = 1, min(first_position + nth), NULL) position")
    )
    lengths = segments.groupBy("scan").agg(
        F.expr("sum(last_index - first_index + 1) AS length")
    )
    probed_rows = probes.where("size(row_keys) > 0").withColumn(
        "key", F.expr("row_keys[0]")
    )
    row_drift = lookup(probed_rows, positions, ["scan", "key"]).withColumn(
        "drift", F.expr("page_offset - position")
    )
    end_drift = (
        probed_rows.groupBy("scan")
        .agg(
            F.expr(f"max(page_offset) + {step} AS page_offset"),
            F.expr("max_by(declared_size, page_id) AS size"),
        )
        .join(lengths, "scan", "left")
        .withColumn("drift", F.expr("size - length"))
    )
    return (
        union_aligned(row_drift, end_drift)
        .selectExpr(
            "scan",
            "drift",
            f"posexplode(array(page_offset, page_offset - {step})) AS (side, low)",
        )
        .groupBy("scan", "low")
        .agg(
            F.expr(
                "count(*) = 2 AND (count(drift) < 2 OR min(drift) != max(drift)) AS changed"
            )
        )
        .where("changed")
        .selectExpr("scan", f"low + {step // 2} AS spot")
    )


def _explode_response_rows(responses: DataFrame) -> DataFrame:
    """Explode responses into rows with a unique ``place``. The list head is a sentinel row with ``index`` -1.

    Responses are matched on ``anchor``, a hash of a row and its predecessor, so that a single moved or
    duplicated row matches nothing.
    """
    row_struct = "struct(at - lead AS index, key AS key, get(keys, at - 1) AS previous)"
    position_columns = {
        "anchor": F.expr(
            "if(index = 0 AND lead = 0, NULL, xxhash64(scan, previous, key))"
        ),
        "place": F.expr("shiftleft(page_id, 16) + index + 1"),
        "spot": F.expr("page_offset + index"),
    }
    return (
        responses.withColumn("lead", F.expr("int(page_offset = 0)"))
        .withColumn("keys", F.expr("array_repeat(0L, lead) || row_keys"))
        .selectExpr(
            "*",
            "size(row_keys) - 1 AS final_index",
            f"inline(transform(keys, (key, at) -> {row_struct}))",
        )
        .withColumns(position_columns)
        .select(
            "scan",
            "sweep",
            "page_id",
            "at_end",
            "final_index",
            "index",
            "key",
            "previous",
            *position_columns,
        )
    )


def _build_segments(responses: DataFrame) -> DataFrame:
    """Link each anchor to the latest response showing what follows it, so deleted rows do not break the chain."""
    fetched = _explode_response_rows(responses)
    anchor_targets = (
        fetched.where("anchor IS NOT NULL")
        .groupBy("anchor")
        .agg(
            F.expr("max(if(index < final_index OR at_end, place, NULL)) AS guide"),
            F.expr("count(*) = count(DISTINCT page_id) AS unmistakable"),
        )
        .where("unmistakable")
    )
    following_rows = (
        Window.partitionBy("page_id")
        .orderBy(F.desc("index"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    candidate_starts = (
        lookup(fetched, anchor_targets, "anchor", spread_by="place")
        .withColumn(
            "turn",
            F.expr("min(if(guide != place, struct(index, guide), NULL))").over(
                following_rows
            ),
        )
        .where("guide IS NULL OR guide = place")
    )
    entry_points = candidate_starts.selectExpr(
        "turn.guide AS place", "true AS entered"
    ).distinct()
    return (
        candidate_starts.join(entry_points, "place", "left")
        .where("entered OR index < 0 OR anchor IS NULL")
        .selectExpr(
            "scan",
            "page_id",
            "place",
            "index + 1 AS first_index",
            "coalesce(turn.index, final_index) AS last_index",
            "bigint(last_index - index) AS length",
            "spot + length AS last_offset",
            "turn.guide AS next",
            "turn IS NULL AND at_end AS finishes",
            "if(index < 0, 0L, NULL) AS first_position",
        )
    )


def _propagate_positions(segments: DataFrame) -> Stage:
    """Propagate ``first_position`` from the head by pointer doubling. Cycles add no new positions."""
    chain = segments.selectExpr("*", "next AS far", "length AS span")
    previous_stage = None
    while True:
        next_hops = chain.selectExpr("place AS far", "far AS farther", "span AS more")
        by_target = chain.where("first_position IS NOT NULL").groupBy(
            F.col("far").alias("place")
        )
        updates = {
            "first_position": F.coalesce("first_position", "handed"),
            "far": F.col("farther"),
            "span": F.expr("span + more"),
        }
        current_stage = stage(
            lookup(chain, next_hops, "far", spread_by="place")
            .join(
                by_target.agg(F.expr("min(first_position + span) AS handed")),
                "place",
                "left",
            )
            .withColumns(updates)
            .select(*chain.columns),
            placed=F.count("first_position"),
            under_way=F.expr("count_if(first_index = 0 AND far IS NOT NULL)"),
        )
        if previous_stage:
            previous_stage.release()
        if not current_stage.totals["under_way"] or (
            previous_stage and previous_stage.totals == current_stage.totals
        ):
            return current_stage
        chain = current_stage.rows
        previous_stage = current_stage
