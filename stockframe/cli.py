"""Product-catalog and inventory jobs on Apache Spark."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from stockframe.jobs import exports, pull
from stockframe.jobs.catalog_history import diff_runs
from stockframe.jobs.catalog_sync import PRODUCTS_TABLE, sync_catalog
from stockframe.jobs.landing import land_pages
from stockframe.operators.entities import ENTITY_TYPES
from stockframe.operators.runs import RunIndex, get_latest_run
from stockframe.plans.index import get_builtin_queries
from stockframe.schemas import TABLES
from stockframe.session import build_session
from stockframe.sinks.formats import FORMATS, create_writer
from stockframe.sinks.keyed import KeyedSnapshots
from stockframe.sources import client
from stockframe.sources.baseline import read_baseline_file
from stockframe.sources.pages import read_page_files
from stockframe.sources.tables import read_table
from stockframe.streaming.catalog import ChangeFeed
from stockframe.streaming.entities import EntityMirror
from stockframe.streaming.pages import FetchHealth, PageIngest
from stockframe.streaming.stock import LatestStock, StockoutAlerts, StockReport

STREAMS = {
    "change-feed": ChangeFeed,
    "page-ingest": PageIngest,
    "fetch-health": FetchHealth,
    "latest-stock": LatestStock,
    "stock-report": StockReport,
    "stockout-alerts": StockoutAlerts,
    "entity-mirror": EntityMirror,
}

_SHARED_OPTIONS = {
    "--data": dict(required=True, help="folder of the input tables"),
    "--pages": dict(
        required=True, help="folder of JSON-lines files with one fetch per line"
    ),
    "--output": dict(required=True, help="folder to publish in"),
    "--run-ts": dict(
        type=datetime.fromisoformat, required=True, help="start of the run"
    ),
    "--format": dict(choices=FORMATS, default="parquet"),
    "--folder": dict(
        nargs="+", required=True, metavar="HREF", help="catalog folders to export"
    ),
    "--subfolders": dict(action="store_true", help="include all folders below"),
}


def main(argv: Sequence[str] | None = None) -> None:
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("stockframe").setLevel(logging.INFO)
    options = _build_parser().parse_args(argv)
    try:
        options.run(options)
    except client.ScanError as exc:
        raise SystemExit(
            f"{exc} To go on, start again with --run-ts {options.run_ts.isoformat()}"
        ) from None


def _list_queries(_: Namespace) -> None:
    """List the built-in queries."""
    for name, query in get_builtin_queries().items():
        print(f"{name:<26}{inspect.getdoc(query).splitlines()[0]}")


def _run_query(options: Namespace) -> None:
    """Run a built-in query and show or save the result."""
    query = get_builtin_queries()[options.name]
    if options.output:
        if "output_dir" not in inspect.signature(query).parameters:
            raise SystemExit(
                f"{options.name} publishes nothing; use --save to keep its rows."
            )
        query = partial(query, output_dir=options.output)
    result_df = query(build_session(), options.data)
    if options.save:
        create_writer(result_df, options.format).save(options.save)
    else:
        result_df.show(truncate=40)


def _endpoint(options: Namespace) -> client.Endpoint:
    return client.Endpoint(
        options.url,
        filters=tuple(options.filter),
        parameters=dict(
            parameter.partition("=")[::2] for parameter in options.parameter
        ),
        page_size=options.page_size,
        timeout=options.timeout,
        max_in_flight=options.max_in_flight,
        look_backs=options.look_backs,
    )


def _pull(options: Namespace) -> None:
    """Ingest an API collection into an input table."""
    endpoint = _endpoint(options)
    if options.table == "page_fetches":
        pull.pull_pages(build_session(), endpoint, options.data, options.run_ts)
    elif options.table:
        pull.pull_table(
            build_session(), endpoint, options.table, options.data, options.run_ts
        )
    else:
        pull.pull_documents(
            build_session(), endpoint, options.entity_type, options.data, options.run_ts
        )


def _pull_catalog(options: Namespace) -> None:
    """Run the daily job: pull the item list from the API and publish its report and diff."""
    dirs = options.data, options.output
    diff_df = pull.pull_catalog(
        build_session(), _endpoint(options), *dirs, options.run_ts, options.table
    )
    diff_df.groupBy("change").count().show()


def _pull_stock(options: Namespace) -> None:
    """Pull the stock report and its linked item details, and publish it with added and removed paths."""
    sheets_df = pull.pull_stock_report(
        build_session(),
        _endpoint(options),
        options.data,
        options.output,
        options.run_ts,
    )
    sheets_df.groupBy("sheet", "change").count().show(truncate=False)


def _pull_subtrees(options: Namespace) -> None:
    """Export barcodes for the selected folders directly from the API."""
    requests_df = _build_export_requests(build_session(), options, options.subfolders)
    _print_export_count(
        pull.pull_subtrees(
            _endpoint(options),
            requests_df,
            options.output,
            options.run_ts,
            options.format,
        )
    )


def _pull_status(options: Namespace) -> None:
    """List interrupted pulls with their progress and the run timestamp needed to resume them."""
    unfinished_df = pull.list_unfinished_pulls(build_session(), options.data)
    unfinished_df.show(unfinished_df.count(), truncate=False)


def _sync_catalog(options: Namespace) -> None:
    """Publish the catalog report, with change labels, from one run of raw pages."""
    spark = build_session()
    baseline_df = (
        read_baseline_file(spark, options.baseline) if options.baseline else None
    )
    fetches_df = read_page_files(spark, options.pages)
    diff_df = sync_catalog(
        fetches_df, options.output, options.run_ts, baseline_df, options.table
    )
    diff_df.groupBy("change").count().show()


def _diff_runs(options: Namespace) -> None:
    """Compare any two runs of the item list using a bucketed snapshot store."""
    spark = build_session()
    run_index = RunIndex(read_table(spark, options.data, "assortment"))
    store = KeyedSnapshots(spark, options.store)
    if unknown_runs := {options.run_ts, options.earlier} - {
        *run_index.times,
        *store.runs(),
    }:
        raise SystemExit(f"There is no run of {min(unknown_runs)}.")
    diff_df = diff_runs(run_index, store, options.run_ts, options.earlier)
    create_writer(diff_df.where("change != ''"), options.format).save(options.save)


def _trace_codes(options: Namespace) -> None:
    """Export the rows for the given item codes from every run in a bucketed snapshot store."""
    trace_df = KeyedSnapshots(build_session(), options.store).trace(options.code)
    if trace_df is None:
        raise SystemExit(f"There is no snapshot in {options.store}.")
    create_writer(trace_df, options.format).save(options.save)


def _land_pages(options: Namespace) -> None:
    """Load raw pages into a typed item table and a rejects table."""
    items_df, rejects_df = land_pages(
        read_page_files(build_session(), options.pages), options.output
    )
    print(f"Landed {items_df.count()} items and rejected {rejects_df.count()}.")


def _export_barcodes(options: Namespace) -> None:
    """Export the code, name and barcodes of each item in the selected folders."""
    inputs = _load_folder_inputs(build_session(), options, options.subfolders)
    _print_export_count(
        exports.export_barcodes(
            *inputs, options.output, options.in_stock, options.format
        )
    )


def _export_categories(options: Namespace) -> None:
    """Export in-stock items from the selected folders, grouped by path."""
    spark = build_session()
    inputs = _load_folder_inputs(spark, options, subfolders=False)
    details_df = read_table(spark, options.data, "item_details")
    _print_export_count(
        exports.export_categories(*inputs, details_df, options.output, options.format)
    )


def _export_entities(options: Namespace) -> None:
    """Export entity types as tables with one column per key."""
    docs_df = read_table(build_session(), options.data, "entity_docs")
    exports.export_entities(
        docs_df,
        options.output,
        _now(),
        options.types,
        options.format,
        options.max_columns,
    )


def _run_stream(options: Namespace) -> None:
    """Stream files from an input directory and keep the output table up to date."""
    spark, inputs = build_session(), []
    if options.name in ("change-feed", "stock-report") and not options.data:
        raise SystemExit(f"{options.name} needs --data.")
    if options.name == "change-feed":
        inputs = [partial(read_table, spark, options.data, "assortment")]
    if options.name == "stock-report":
        inputs = [read_table(spark, options.data, "item_details")]
    job = STREAMS[options.name](spark, options.output, *inputs)
    job.start(options.inbox, options.format, options.interval).awaitTermination()


def _now() -> datetime:
    return datetime.now().replace(microsecond=0)


def _build_export_requests(
    spark: SparkSession, options: Namespace, subfolders: bool
) -> DataFrame:
    requests = [
        (request_id, href, subfolders, _now())
        for request_id, href in enumerate(options.folder, 1)
    ]
    return spark.createDataFrame(requests, TABLES["export_requests"])


def _load_folder_inputs(
    spark: SparkSession, options: Namespace, subfolders: bool
) -> list[DataFrame]:
    return [
        get_latest_run(read_table(spark, options.data, "assortment")),
        read_table(spark, options.data, "folders"),
        _build_export_requests(spark, options, subfolders),
    ]


def _print_export_count(exported_df: DataFrame) -> None:
    print(f"Exported {exported_df.count()} rows.")


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="stockframe", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable[[Namespace], None], *shared_options: str
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in shared_options:
            subparser.add_argument(option, **_SHARED_OPTIONS[option])
        return subparser

    def add_api_command(
        name: str,
        handler: Callable[[Namespace], None],
        url_help: str,
        *shared_options: str,
    ) -> ArgumentParser:
        subparser = add_command(name, handler, *shared_options)
        subparser.epilog = f"Credentials come from {client.USERNAME_VARIABLE} and {client.PASSWORD_VARIABLE}."
        subparser.add_argument("--url", required=True, help=url_help)
        subparser.add_argument(
            "--run-ts",
            type=datetime.fromisoformat,
            default=_now(),
            help="repeat it to finish a run",
        )
        subparser.add_argument(
            "--filter", nargs="*", default=[], help="such as stockMode=positiveOnly"
        )
        subparser.add_argument(
            "--parameter",
            nargs="*",
            default=[],
            help="passed on as it is, such as expand=agent",
        )
        subparser.add_argument("--page-size", type=int, default=client.MAX_PAGE_SIZE)
        subparser.add_argument("--timeout", type=float, default=client.TIMEOUT_SECONDS)
        subparser.add_argument(
            "--max-in-flight", type=int, default=client.MAX_IN_FLIGHT
        )
        subparser.add_argument(
            "--look-backs",
            type=int,
            default=2,
            help="searches for moved rows; 0 if edits move none",
        )
        return subparser

    add_command("list", _list_queries)

    query_parser = add_command("query", _run_query, "--data", "--format")
    query_parser.add_argument("name", choices=get_builtin_queries(), metavar="NAME")
    query_parser.add_argument(
        "--output", help="folder to publish in, for queries that publish"
    )
    query_parser.add_argument(
        "--save", help="new folder to write the resulting rows to"
    )

    pull_parser = add_api_command(
        "pull", _pull, "the collection, or the address above all entity types", "--data"
    )
    target_group = pull_parser.add_mutually_exclusive_group(required=True)
    target_group.add_argument("--table", choices=[*pull.PULLED_TABLES, "page_fetches"])
    target_group.add_argument(
        "--entity-type", nargs="+", choices=ENTITY_TYPES, metavar="TYPE"
    )

    catalog_parser = add_api_command(
        "pull-catalog", _pull_catalog, "the item list", "--data", "--output"
    )
    catalog_parser.add_argument(
        "--table", help="SQL table to keep at the current report"
    )

    add_api_command("pull-stock", _pull_stock, "the stock report", "--data", "--output")

    url_help = "the address above all entity types"
    add_api_command(
        "pull-subtrees",
        _pull_subtrees,
        url_help,
        "--output",
        "--folder",
        "--subfolders",
        "--format",
    )

    add_command("pull-status", _pull_status, "--data")

    sync_parser = add_command(
        "sync-catalog", _sync_catalog, "--pages", "--output", "--run-ts"
    )
    sync_parser.add_argument(
        "--baseline", help="CSV of code and stock to compare the first run with"
    )
    sync_parser.add_argument(
        "--table",
        default=PRODUCTS_TABLE,
        help="SQL table to keep at the current report",
    )

    diff_parser = add_command("diff-runs", _diff_runs, "--data", "--run-ts", "--format")
    diff_parser.add_argument(
        "--earlier",
        type=datetime.fromisoformat,
        required=True,
        help="the run to compare with",
    )
    diff_parser.add_argument(
        "--store", required=True, help="folder that keeps the snapshots"
    )
    diff_parser.add_argument(
        "--save", required=True, help="new folder to write the differences to"
    )

    trace_parser = add_command("trace-codes", _trace_codes, "--format")
    trace_parser.add_argument(
        "--code", nargs="+", required=True, help="the item codes to follow"
    )
    trace_parser.add_argument(
        "--store", required=True, help="folder that keeps the snapshots"
    )
    trace_parser.add_argument(
        "--save", required=True, help="new folder to write the rows to"
    )

    add_command("land-pages", _land_pages, "--pages", "--output")

    export_options = ["--data", "--output", "--folder", "--format"]
    barcodes_parser = add_command(
        "export-barcodes", _export_barcodes, *export_options, "--subfolders"
    )
    barcodes_parser.add_argument(
        "--in-stock", action="store_true", help="only items in stock, with their stock"
    )

    add_command("export-categories", _export_categories, *export_options)

    entities_parser = add_command(
        "export-entities", _export_entities, "--data", "--output", "--format"
    )
    entities_parser.add_argument(
        "--types", nargs="+", choices=ENTITY_TYPES, default=ENTITY_TYPES, metavar="TYPE"
    )
    entities_parser.add_argument(
        "--max-columns",
        type=int,
        default=exports.MAX_COLUMNS,
        help="rarer keys go to a long table",
    )

    stream_parser = add_command("stream", _run_stream, "--output", "--format")
    stream_parser.add_argument("name", choices=STREAMS)
    stream_parser.add_argument(
        "--inbox", required=True, help="folder that the files arrive in"
    )
    stream_parser.add_argument(
        "--data", help="folder of the input tables, for change-feed and stock-report"
    )
    stream_parser.add_argument(
        "--interval",
        help='keep watching, such as "1 minute"; otherwise end when caught up',
    )
    return parser
