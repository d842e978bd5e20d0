"""Tests that compare sketches with exact results and evaluate models on held-out data."""

from __future__ import annotations

import os

import numpy as np
import pyarrow.parquet as pq
import pytest

from stockframe.functions.prices import PRICE_TYPES
from stockframe.models import folder_suggestion, price_estimate, stockout_risk
from stockframe.operators import sketches
from stockframe.operators.runs import filter_runs
from stockframe.operators.stock_history import classify_stock_patterns
from stockframe.plans import predictions, quality
from stockframe.sources.tables import read_feed, read_table
from tests.awkward_tables import write_tables
from tests.building import (
    day,
    prices,
    product,
    collect_sorted_rows,
    stock_row,
    table,
    write_input_tables,
)
from tests.plans import rows_moved


@pytest.fixture(scope="module", params=["sample", "awkward"])
def tables(request, data_dir, tmp_path_factory):
    input_dir = (
        data_dir
        if request.param == "sample"
        else write_tables(tmp_path_factory.mktemp("awkward"), seed=4)
    )
    return input_dir, pq.read_table(f"{input_dir}/assortment.parquet").to_pylist()


def test_cardinality_estimates_are_close_to_exact_counts(spark, tables):
    input_dir, items = tables
    estimates = quality.approx_run_cardinality(spark, input_dir).collect()
    assert {run.run_ts for run in estimates} == {item["run_ts"] for item in items}
    for run in estimates:
        run_items = [item for item in items if item["run_ts"] == run.run_ts]
        assert run.row_count == len(run_items)
        for suffix, rows in [
            ("", run_items),
            ("_so_far", [item for item in items if item["run_ts"] <= run.run_ts]),
        ]:
            values = {
                "ids": {item["id"] for item in rows},
                "codes": {item["code"] for item in rows},
                "serials": {serial for item in rows for serial in item["things"] or []},
            }
            for name, distinct in values.items():
                assert run[name + suffix] == pytest.approx(
                    len(distinct - {None}), rel=0.05, abs=2
                )


def test_sketches_stay_accurate_at_high_cardinality(spark):
    items_df = spark.range(400_000).selectExpr(
        "make_timestamp_ntz(2025, 1, 1 + int(id % 2), 0, 0, 0) AS run_ts",
        "string(id) AS id",
        "string(id DIV 2) AS code",
        "cast(NULL AS array<string>) AS things",
    )
    latest = (
        sketches.estimate_run_cardinality(sketches.build_run_sketches(items_df))
        .orderBy("run_ts")
        .collect()[-1]
    )
    assert (latest.ids, latest.ids_so_far, latest.codes_so_far) == pytest.approx(
        (2e5, 4e5, 2e5), rel=0.05
    )
    assert latest.serials == latest.serials_so_far == 0


def test_cumulative_counts_need_only_stored_sketches_for_past_runs(
    spark, tmp_path, output_dir
):
    for run, keys in [(1, "ab"), (2, "bc"), (3, "d")]:
        input_dir = tmp_path / f"only-run-{run}"
        table(spark, "assortment", [product(key, run) for key in keys]).write.parquet(
            f"{input_dir}/assortment.parquet"
        )
        totals_df = quality.approx_run_cardinality(spark, str(input_dir), output_dir)
    assert collect_sorted_rows(totals_df, "run_ts", "ids", "ids_so_far") == [
        (day(1), 2, 2),
        (day(2), 2, 3),
        (day(3), 1, 4),
    ]


def test_sketch_is_recomputed_when_past_run_gains_rows(spark, tmp_path, output_dir):
    for keys in ("a", "abc"):
        input_dir = write_input_tables(
            tmp_path,
            {"assortment": [*(product(key, 1) for key in keys), product("a", 2)]},
        )
        totals_df = quality.approx_run_cardinality(spark, input_dir, output_dir)
    assert collect_sorted_rows(totals_df, "run_ts", "row_count", "ids_so_far") == [
        (day(1), 3, 3),
        (day(2), 1, 3),
    ]


def test_price_quantiles_are_within_rank_error_tolerance(spark, tables):
    input_dir, items = tables
    exact_prices = {}
    for item in items:
        entries = [
            entry
            for entry in item["sale_prices"] or []
            if entry and entry["price_type"]
        ]
        last_price_by_type = {
            entry["price_type"]["name"]: (entry["value"] or 0) / 100
            for entry in entries
        }
        for short_name, name in PRICE_TYPES.items():
            if last_price_by_type.get(name, 0) > 0:
                exact_prices.setdefault((item["run_ts"], short_name), []).append(
                    last_price_by_type[name]
                )
    estimates = {
        (row.run_ts, row.price_type): row
        for row in quality.approx_price_quantiles(spark, input_dir).collect()
    }
    assert estimates.keys() == exact_prices.keys()
    for key, row in estimates.items():
        values = np.array(exact_prices[key])
        assert (row.price_count, row.min_price, row.max_price) == (
            len(values),
            values.min(),
            values.max(),
        )
        for name, quantile in sketches.QUANTILES.items():
            assert row[name] in values
            assert (values < row[name]).mean() <= quantile + 0.005
            assert (values <= row[name]).mean() >= quantile - 0.005


def read_metrics(spark, output_dir):
    return spark.read.parquet(f"{output_dir}/metrics").first()


def test_folder_suggestions_beat_majority_class_baseline(spark, data_dir, output_dir):
    scored_df = predictions.folder_suggestion(spark, data_dir, output_dir)
    scored_pdf = scored_df.toPandas()
    train_pdf = scored_pdf[scored_pdf.split == "train"]
    test_pdf = scored_pdf[scored_pdf.split == "test"]
    accuracy = (test_pdf.suggested_folder == test_pdf.top_folder).mean()
    assert (
        len(test_pdf) >= 80
        and accuracy
        >= (test_pdf.top_folder == train_pdf.top_folder.mode()[0]).mean() + 0.2
    )
    assert (
        scored_pdf.suggested_folder.isin(train_pdf.top_folder).all()
        and scored_pdf.confidence.between(0, 1).all()
    )
    assert read_metrics(spark, output_dir).accuracy == pytest.approx(accuracy)
    examples_df = folder_suggestion.build_examples(
        read_table(spark, data_dir, "item_details")
    )
    loaded_model = folder_suggestion.FolderModel.load(spark, f"{output_dir}/model")
    assert collect_sorted_rows(
        folder_suggestion.suggest_folders(loaded_model, examples_df)
    ) == collect_sorted_rows(scored_df)


@pytest.mark.parametrize("other_folders", [0, 40])
def test_suggestion_and_confidence_match_exhaustive_scoring(spark, other_folders):
    # Each term in "Red bolts" is more frequent in another folder; only the combination identifies it.
    labeled = (
        [("Paint", "red tin")] * 30
        + [("Bolts", "steel bolt")] * 20
        + [("Red bolts", "red bolt")] * 8
    )
    labeled += [
        (f"Other {n}", f"steel kind{n} {'tin' * (n % 2)}") for n in range(other_folders)
    ]
    unlabeled = [
        (None, name)
        for name in (
            "red bolt",
            "tin",
            "steel tin",
            "steel kind3 kind5",
            "red unseen",
            "",
        )
    ]
    examples_df = spark.createDataFrame(
        [
            (str(n), name, folder, "train", name.split())
            for n, (folder, name) in enumerate(labeled + unlabeled)
        ],
        "href string, name string, top_folder string, split string, terms array<string>",
    )
    model = folder_suggestion.train(examples_df.where("top_folder IS NOT NULL"))
    gains = {(row.term, row.folder): row.gain for row in model.evidence.collect()}
    folders = sorted(model.folders.select("folder", "prior", "cost").collect())
    suggestions = folder_suggestion.suggest_folders(model, examples_df).collect()
    assert len(suggestions) == len(labeled + unlabeled)
    assert {row.suggested_folder for row in suggestions if row.name == "red bolt"} == {
        "Red bolts"
    }
    for row in suggestions:
        known_terms = {"", *row.name.split()} & {term for term, _ in gains}
        scores = [
            prior + sum(gains.get((term, folder), 0) - cost for term in known_terms)
            for folder, prior, cost in folders
        ]
        odds = np.exp([float(score - max(scores)) for score in scores])
        assert row.suggested_folder == folders[odds.argmax()].folder
        assert row.confidence == pytest.approx(1 / odds.sum(), abs=1e-6)


def test_suggest_folders_avoids_cross_join_of_names_and_folders(spark):
    # Each name is a unique pair of terms, and each term is common: it appears in 20 or 50 of the 1,000 folders.
    examples_df = spark.range(1_000).selectExpr(
        "string(id) AS href",
        "'' AS name",
        "string(id) AS top_folder",
        "'train' AS split",
        "array('a' || id % 50, 'b' || id DIV 20) AS terms",
    )
    model = folder_suggestion.train(examples_df)
    with rows_moved(spark) as row_counts:
        assert all(
            row.suggested_folder == row.top_folder
            for row in folder_suggestion.suggest_folders(model, examples_df).collect()
        )
    assert row_counts["read"] + row_counts["shuffled"] < 1_000 * 1_000 / 4


def test_models_scale_to_thousands_of_product_types_and_folders(spark, tmp_path):
    def make_item_detail(index: int) -> dict:
        product_type = index // 10
        price = prices(("retail", 100 * 1.05 ** (product_type * 37 % 100)))
        return product(
            str(index),
            name=f"kind{product_type} steel",
            path_name=f"top{product_type}/sub",
            sale_prices=price,
        )

    details_df = table(
        spark, "item_details", list(map(make_item_detail, range(30_000)))
    )
    folder_suggestion.run(details_df, str(tmp_path / "folders"))
    price_estimate.run(details_df, str(tmp_path / "prices"))
    assert read_metrics(spark, tmp_path / "folders") == (6_000, 1.0)
    # A baseline that always predicts the median price has a median log error of about 1.2.
    assert read_metrics(spark, tmp_path / "prices").median_log_error < 0.2


def test_price_estimates_beat_median_baseline_and_are_deterministic(
    spark, data_dir, output_dir
):
    scored_df = predictions.price_estimate(spark, data_dir, output_dir)
    scored_pdf = scored_df.toPandas()
    test_pdf = scored_pdf[scored_pdf.split == "test"]
    error = np.abs(np.log(test_pdf.estimate / test_pdf.price_retail)).median()
    baseline_error = np.abs(
        np.log(
            scored_pdf[scored_pdf.split == "train"].price_retail.median()
            / test_pdf.price_retail
        )
    ).median()
    assert len(test_pdf) >= 100 and error <= 0.7 * baseline_error
    assert np.isfinite(scored_pdf.estimate).all() and (scored_pdf.estimate > 0).all()
    assert read_metrics(spark, output_dir).median_log_error == pytest.approx(
        error, rel=0.05
    )
    assert collect_sorted_rows(
        predictions.price_estimate(spark, data_dir)
    ) == collect_sorted_rows(scored_df)


def test_stockout_risk_meets_auc_threshold_on_held_out_run(spark, output_dir):
    scored_pdf = predictions.stockout_risk(
        spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1"), output_dir
    ).toPandas()
    positive_scores, negative_scores = (
        scored_pdf[scored_pdf.ran_out.eq(label)].risk.to_numpy()
        for label in (True, False)
    )
    auc = (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2
    assert len(positive_scores) >= 100 and auc >= 0.65
    assert (
        scored_pdf.risk.between(0, 1).all()
        and scored_pdf.ran_out.isna()
        .eq(scored_pdf.run_ts == scored_pdf.run_ts.max())
        .all()
    )
    assert read_metrics(spark, output_dir).auc == pytest.approx(auc, abs=0.005)


def test_stockout_features_do_not_leak_future_data(spark, data_dir):
    stock_df, runs = read_feed(spark, data_dir, "stock_rows")
    point_in_time_df, full_history_df = (
        filter_runs(stockout_risk.cases(stock_df, known_runs), runs[:6])
        for known_runs in (runs[:6], runs)
    )
    assert collect_sorted_rows(point_in_time_df.drop("ran_out")) == collect_sorted_rows(
        full_history_df.drop("ran_out")
    )


@pytest.mark.parametrize("train_rows", [0, 1])
def test_models_handle_zero_or_one_training_row(spark, tmp_path, train_rows):
    labeled_item = product(
        "a", name="Болт", path_name="Bolts/M8", sale_prices=prices(("retail", 500))
    )
    details_df = table(
        spark, "item_details", [product("blank"), *[labeled_item] * train_rows]
    )
    suggestions_df = folder_suggestion.run(details_df, str(tmp_path / "folders"))
    estimates_df = price_estimate.run(details_df, str(tmp_path / "prices"))
    assert {row.suggested_folder for row in suggestions_df.collect()} == {
        "Bolts" if train_rows else None
    }
    assert estimates_df.first().estimate == (
        pytest.approx(5, rel=1e-5) if train_rows else None
    )


def test_stockout_risk_is_scored_when_history_is_too_short_to_train(spark, output_dir):
    stock_df = table(spark, "stock_rows", [stock_row("a", 1, 2), stock_row("b", 2, 1)])
    risks_df = stockout_risk.run(stock_df, [day(1), day(2)], output_dir)
    assert collect_sorted_rows(risks_df, "run_ts", "ran_out", "risk") == [
        (day(1), True, 0.5),
        (day(2), None, 0.5),
    ]


def test_typical_stock_histories_get_expected_segments(spark):
    absent = object()
    histories = {
        "steady_seller": [12, 10, 8, 6, 4, 2],
        "erratic_seller": [60, 59, 29, 28, 27, 2],
        "rare_mover": [3, 3, None, 2, 2, 2],
        "lumpy_mover": [31, 31, 30, 30, 30, 0],
        "dead_stock": [4, absent, None, 4, 6, absent],
        "never_stocked": [0, -1, absent, absent, absent, absent],
        "too_new": [absent, absent, absent, absent, absent, 9],
    }
    rows = [
        stock_row(segment, run, stock)
        for segment, stocks in histories.items()
        for run, stock in enumerate(stocks, 1)
        if stock is not absent
    ]
    segments_df = classify_stock_patterns(
        table(spark, "stock_rows", rows), [day(run) for run in range(1, 7)]
    )
    assert {row.item.split("/")[-1]: row.segment for row in segments_df.collect()} == {
        name: name for name in histories
    }
