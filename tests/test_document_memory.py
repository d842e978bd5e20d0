"""Test that worker memory stays bounded when splitting pages into documents. All API responses are synthetic."""

from __future__ import annotations

import json
import tracemalloc
from types import SimpleNamespace

import pyarrow as pa

from stockframe.jobs import pull
from stockframe.sources import api
from tests.building import day
from tests.shifting_api import ShiftingApi


def test_worker_receives_small_batches_and_decodes_one_page_at_a_time(
    spark, tmp_path, output_dir, monkeypatch
):
    read_collections = api.read_collections
    captured_funcs = []

    def spy_read_collections(*args):
        def map_in_arrow(func, schema):
            def map_with_batch_limit(batches):
                for batch in batches:
                    if batch.num_rows > 4:
                        raise MemoryError(f"{batch.num_rows} pages came at once.")
                    yield from func([batch])

            captured_funcs.append(func)
            return read_collections(*args).mapInArrow(map_with_batch_limit, schema)

        return SimpleNamespace(mapInArrow=map_in_arrow)

    monkeypatch.setattr(api, "read_collections", spy_read_collections)
    endpoint = ShiftingApi(tmp_path / "journal", [list(map(str, range(40)))]).endpoint(
        page_size=2, max_in_flight=1
    )
    assert (
        pull.pull_documents(spark, endpoint, ["store"], output_dir, day(1)).count()
        == 40
    )

    body = json.dumps({"rows": [{"name": "x" * 1000}] * 100})
    page = {
        "scan": "store",
        "body": body,
        "first_index": 0,
        "last_index": 99,
        "first_position": 0,
    }
    batch = pa.RecordBatch.from_pylist([page] * 50)
    tracemalloc.start()
    try:
        assert (
            sum(doc_batch.num_rows for doc_batch in captured_funcs[0]([batch])) == 5000
        )
        assert tracemalloc.get_traced_memory()[1] < 10 * len(body)
    finally:
        tracemalloc.stop()
