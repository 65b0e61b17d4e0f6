"""The command line: list the queries, run one, build a chart, or import files as a table."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from dataclasses import fields
from datetime import date

from tallyard.catalog import all_queries
from tallyard.plans.orders.explore import CHART_KINDS, ChartSpec, build_filtered_chart
from tallyard.plans.orders.model import OrderData, DashboardFilter
from tallyard.runtime.session import build_session
from tallyard.sources.imports import read_table_from_files
from tallyard.sources.outputs import Outputs
from tallyard.sources.tables import SCHEMAS, InputError, get_table_path


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command. On ``InputError``, print the message and exit with status 1."""
    logging.basicConfig(format="tallyard: %(message)s")
    logging.getLogger("tallyard").setLevel(logging.INFO)
    parser = _build_parser()
    options = parser.parse_args(argv)
    try:
        options.command(options)
    except InputError as error:
        parser.exit(1, f"tallyard: {error}\n")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallyard", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    subparsers.add_parser("list", help="name and describe every query").set_defaults(
        command=_list_queries
    )

    run_parser = subparsers.add_parser(
        "run", help="run a query and show its first rows"
    )
    run_parser.set_defaults(command=_run_query)
    run_parser.add_argument("query", choices=all_queries(), metavar="query")
    run_parser.add_argument("data_dir", help="the folder that holds the input tables")
    run_parser.add_argument("--output", help="the folder to write result tables to")
    run_parser.add_argument("--show", type=int, default=20, metavar="ROWS")
    run_parser.add_argument(
        "--strict", action="store_true", help="stop on unreadable dates"
    )
    run_parser.add_argument(
        "--reuse-parsed", action="store_true", help="start from saved reviews"
    )
    _add_filter_arguments(run_parser)

    chart_parser = subparsers.add_parser(
        "chart", help="show the table behind any chart of the orders"
    )
    chart_parser.set_defaults(command=_run_chart)
    chart_parser.add_argument("kind", choices=CHART_KINDS)
    chart_parser.add_argument("measure", help="the numeric column to chart")
    chart_parser.add_argument("data_dir", help="the folder that holds the input tables")
    chart_parser.add_argument("--grain", choices=("line", "order"), default="line")
    chart_parser.add_argument(
        "--x", help="the date or number along a scatter or line chart"
    )
    chart_parser.add_argument(
        "--group", help="the text column that names bars, boxes or series"
    )
    chart_parser.add_argument(
        "--aggregation", choices=("sum", "mean", "median", "count"), default="sum"
    )
    chart_parser.add_argument("--bins", type=int, default=30)
    chart_parser.add_argument("--output", help="the folder to write the table to")
    chart_parser.add_argument("--show", type=int, default=20, metavar="ROWS")
    _add_filter_arguments(chart_parser)

    import_parser = subparsers.add_parser(
        "import", help="make an input table from CSV, text or HTML files"
    )
    import_parser.set_defaults(command=_import_table)
    import_parser.add_argument("table", choices=SCHEMAS, metavar="table")
    import_parser.add_argument("files", help="a file, folder or pattern")
    import_parser.add_argument(
        "data_dir", help="the folder that gets the table, which must be new there"
    )
    return parser


def _add_filter_arguments(parser: argparse.ArgumentParser) -> None:
    filters = parser.add_argument_group(
        "filters of the orders dashboard, charts and export"
    )
    for bound in ("--start", "--end"):
        filters.add_argument(bound, type=date.fromisoformat, metavar="YYYY-MM-DD")
    for facet in ("--segments", "--regions", "--categories"):
        filters.add_argument(facet, nargs="*", metavar="VALUE")


def _get_dataclass_kwargs(options: argparse.Namespace, dataclass_type: type) -> dict:
    return {
        field.name: getattr(options, field.name) for field in fields(dataclass_type)
    }


def _list_queries(options: argparse.Namespace) -> None:
    for name, query in all_queries().items():
        print(f"{name:34}{inspect.getdoc(query).splitlines()[0]}")


def _run_query(options: argparse.Namespace) -> None:
    query = all_queries()[options.query]
    query_params = inspect.signature(query).parameters
    query_kwargs = {
        name: True for name in ("strict", "reuse_parsed") if getattr(options, name)
    }
    filter_kwargs = _get_dataclass_kwargs(options, DashboardFilter)
    if any(value is not None for value in filter_kwargs.values()):
        query_kwargs["selection"] = DashboardFilter(**filter_kwargs)
    unsupported = [name for name in query_kwargs if name not in query_params]
    if unsupported:
        raise InputError(f"{options.query} takes no {' or '.join(unsupported)} option.")

    spark = build_session(f"tallyard {options.query}")
    if "output_dir" in query_params:
        result = query(spark, options.data_dir, options.output, **query_kwargs)
    else:
        result = query(spark, options.data_dir)
        if options.output:
            result = Outputs(spark, options.output).write(options.query, result)
    result.show(options.show, truncate=40)


def _run_chart(options: argparse.Namespace) -> None:
    data = OrderData(build_session("tallyard chart"), options.data_dir, checked=True)
    try:
        spec = ChartSpec(**_get_dataclass_kwargs(options, ChartSpec))
        chart_df = build_filtered_chart(
            data,
            DashboardFilter(**_get_dataclass_kwargs(options, DashboardFilter)),
            spec,
        )
    except (KeyError, TypeError, ValueError) as error:
        raise InputError(str(error)) from error
    if options.output:
        chart_df = Outputs(data.spark, options.output).write(
            f"{spec.grain}_{spec.kind}", chart_df
        )
    chart_df.show(options.show, truncate=40)


def _import_table(options: argparse.Namespace) -> None:
    spark = build_session(f"tallyard import {options.table}")
    df = read_table_from_files(spark, options.files, options.table)
    df.write.parquet(get_table_path(options.data_dir, options.table))
