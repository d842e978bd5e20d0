"""Tests that serial number holder segments concatenate into the full lists of item IDs."""

from __future__ import annotations

from collections import defaultdict

from stockframe.operators.history import build_serial_holder_segments, serial_movements
from stockframe.operators.runs import filter_last_two_runs
from tests.building import product, collect_sorted_rows, table


def test_segments_of_skewed_placeholder_serial_concatenate_to_full_id_lists(spark):
    items = [
        product(f"é{number + run}", run, things=["n/a", "n/a"])
        for run in (1, 2)
        for number in range(600)
    ]
    items += [
        product("a", 1, things=["still", "sold", "", None]),
        product("a", 2, things=["still", "bought"]),
    ]
    last_two_runs_df = filter_last_two_runs(table(spark, "assortment", items))
    id_lists = defaultdict(str)
    for serial, side, byte_offset, ids in collect_sorted_rows(
        build_serial_holder_segments(last_two_runs_df, segment_bytes=100)
    ):
        assert (
            byte_offset == len(id_lists[serial, side].encode())
            and len(ids.encode()) < 110
        )
        id_lists[serial, side] += ids
    assert set(id_lists) == {
        ("bought", "new"),
        ("n/a", "new"),
        ("n/a", "old"),
        ("sold", "old"),
    }
    concatenated = [
        (serial, id_lists[serial, "old"], id_lists[serial, "new"])
        for serial in ("bought", "n/a", "sold")
    ]
    assert concatenated == collect_sorted_rows(
        serial_movements(last_two_runs_df), "serial", "old_ids", "new_ids"
    )
