"""Forecast demand, plan replenishment and read the results."""

from __future__ import annotations

import json
import logging
import sys
from argparse import SUPPRESS, ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Sequence
from datetime import date
from itertools import islice

from pyspark.sql import DataFrame, SparkSession

from shelfcast.functions.reorder import DEFAULT_POLICY, PRIORITIES, ReorderPolicy
from shelfcast.models.regressors import LINEAR, REGRESSOR_BY_NAME
from shelfcast.operators.features import HOLDOUT_START
from shelfcast.operators.requests import MAX_LIMITS
from shelfcast.plans.catalog import discover_plans, writes_output
from shelfcast.plans.dashboard import dashboard_from_results
from shelfcast.plans.forecast_job import run_forecast_job
from shelfcast.plans.forecasting import score_with_saved_model, train_and_save_model
from shelfcast.plans.ingest import ingest_folder, ingest_new_files, load_result_folder
from shelfcast.reader import ResultReader
from shelfcast.session import build_session, create_summary_df
from shelfcast.sources.outputs import Outputs


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command, show the first rows of its result, and return the exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("shelfcast").setLevel(logging.INFO)
    try:
        rows = args.command(build_session(args.master), args)
        if args.json:
            _print_json(rows, args.show)
        else:
            rows.show(args.show or args.shown_rows, truncate=False)
    except (FileExistsError, FileNotFoundError, LookupError, ValueError) as refusal:
        print(f"shelfcast: {refusal}", file=sys.stderr)
        return 1
    return 0


def _print_json(rows: DataFrame, limit: int | None) -> None:
    """Print all rows as they arrive, a partition at a time. A list that ``limit`` cuts short says so."""
    remaining = (rows if limit is None else rows.limit(limit + 1)).toLocalIterator()
    print("[", end="")
    for number, row in enumerate(islice(remaining, limit)):
        record = json.dumps(row.asDict(recursive=True), default=str, ensure_ascii=False)
        print("," if number else "", record, sep="\n  ", end="")
    print("\n]")
    if list(remaining):
        print(f"shelfcast: only the first {limit} rows are shown", file=sys.stderr)


def forecast(spark: SparkSession, args: Namespace) -> DataFrame:
    """Train and compare the models on CSV sources, then publish metrics, forecasts and the reorder plan."""
    regressors = [
        regressor
        for name, regressor in REGRESSOR_BY_NAME.items()
        if name in args.models
    ]
    policy = ReorderPolicy(args.horizon_days, args.safety_factor, args.urgent_share)
    result = run_forecast_job(
        spark,
        args.csv_dir,
        args.output_dir,
        args.cutoff,
        regressors,
        policy,
        args.multi_line,
    )
    return result.metrics


def ingest(spark: SparkSession, args: Namespace) -> DataFrame:
    """Validate delivered CSV sources into typed tables and a quarantine."""
    return (ingest_new_files if args.new_files else ingest_folder)(
        spark, args.csv_dir, args.output_dir
    )


def load(spark: SparkSession, args: Namespace) -> DataFrame:
    """Replace the serving tables with CSV files of forecasts, metrics and replenishment."""
    return load_result_folder(spark, args.csv_dir, args.output_dir)


def train(spark: SparkSession, args: Namespace) -> DataFrame:
    """Train one model on the stored tables and save it."""
    model = train_and_save_model(
        spark, args.data_dir, args.model_dir, REGRESSOR_BY_NAME[args.model], args.cutoff
    )
    return create_summary_df(
        spark,
        [(model.name, model.encoder.train_rows)],
        "model string, train_rows bigint",
    )


def score(spark: SparkSession, args: Namespace) -> DataFrame:
    """Score the sales from a saved model's cutoff on."""
    return score_with_saved_model(spark, args.data_dir, args.model_dir, args.output_dir)


def dashboard(spark: SparkSession, args: Namespace) -> DataFrame:
    """Refresh the dashboard's datasets from published results."""
    return dashboard_from_results(spark, args.results_dir, args.output_dir)


def compact(spark: SparkSession, args: Namespace) -> DataFrame:
    """Resolve the row versions that streams and merges have appended to a folder's tables."""
    tables = Outputs(spark, args.output_dir).tables
    if not tables.latest().tables:
        raise FileNotFoundError(f"{args.output_dir} holds no tables")
    return create_summary_df(
        spark, tables.compact().items(), "table_name string, rewritten_months int"
    )


def read(spark: SparkSession, args: Namespace) -> DataFrame:
    """Read published results, from the serving tables or else from their CSV files."""
    given = {
        name: value for name, value in vars(args).items() if name in _QUERY_OPTIONS
    }
    return args.read(ResultReader(spark, args.results_dir), **given)


def run(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a ready-made job or report on the stored tables."""
    plan = discover_plans()[args.plan]
    if args.output_dir and not writes_output(plan):
        raise ValueError(
            f"{args.plan} stores nothing itself; use --save to keep its result"
        )
    rows = plan(
        spark,
        args.data_dir,
        **({"output_dir": args.output_dir} if args.output_dir else {}),
    )
    if not args.save:
        return rows
    rows.write.parquet(args.save)
    return spark.read.schema(rows.schema).parquet(args.save)


_QUERY_OPTIONS = {
    "store_id": {},
    "product_id": {},
    "category": {},
    "priority": {"choices": PRIORITIES},
    "limit": {"type": int},
}
_QUERY_COMMANDS = {
    ResultReader.status: (),
    ResultReader.withheld: (),
    ResultReader.metrics: (),
    ResultReader.forecasts: ("store_id", "product_id", "category", "limit"),
    ResultReader.product_forecasts: ("limit",),
    ResultReader.replenishment: ("priority", "limit"),
    ResultReader.demand_summary: (),
}
_CUTOFF_OPTION = {
    "type": date.fromisoformat,
    "default": HOLDOUT_START,
    "help": "first day not trained on (%(default)s)",
}


def build_parser() -> ArgumentParser:
    """The parser of all commands. Each is named after the function that runs it."""
    parser = ArgumentParser(prog="shelfcast", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; by default the one that spark-submit gives"
    )
    parser.add_argument(
        "--show",
        type=int,
        metavar="ROWS",
        help="rows to print; a table has 20, or 1000 of a read",
    )
    parser.add_argument(
        "--json",
        action="store_true",
        help="print all rows as a JSON list instead of a table",
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(command: Callable, *positional: str) -> ArgumentParser:
        added = commands.add_parser(
            command.__name__,
            help=_docstring_summary(command),
            description=_docstring_summary(command),
        )
        added.set_defaults(command=command, shown_rows=20)
        for name in positional:
            added.add_argument(name)
        return added

    _add_forecast_options(add(forecast, "csv_dir", "output_dir"))
    ingesting = add(ingest, "csv_dir", "output_dir")
    ingesting.add_argument(
        "--new-files",
        action="store_true",
        help="append only what has landed since the last run",
    )
    add(load, "csv_dir", "output_dir")
    training = add(train, "data_dir", "model_dir")
    training.add_argument("--model", choices=REGRESSOR_BY_NAME, default=LINEAR.name)
    training.add_argument("--cutoff", **_CUTOFF_OPTION)
    add(score, "data_dir", "model_dir", "output_dir")
    add(dashboard, "results_dir", "output_dir")
    add(compact, "output_dir")
    _add_query_commands(add(read, "results_dir"))
    _add_plan_commands(add(run))
    return parser


def _add_forecast_options(parser: ArgumentParser) -> None:
    parser.add_argument("--cutoff", **_CUTOFF_OPTION)
    parser.add_argument(
        "--models",
        nargs="+",
        choices=REGRESSOR_BY_NAME,
        default=list(REGRESSOR_BY_NAME),
    )
    parser.add_argument("--horizon-days", type=int, default=DEFAULT_POLICY.horizon_days)
    parser.add_argument(
        "--safety-factor", type=float, default=DEFAULT_POLICY.safety_factor
    )
    parser.add_argument(
        "--urgent-share", type=float, default=DEFAULT_POLICY.urgent_share
    )
    parser.add_argument(
        "--multi-line",
        action="store_true",
        help="allow line breaks inside quoted cells",
    )


def _add_query_commands(parser: ArgumentParser) -> None:
    reads = parser.add_subparsers(required=True, metavar="RESULT")
    for method, options in _QUERY_COMMANDS.items():
        added = reads.add_parser(
            method.__name__.replace("_", "-"), help=_docstring_summary(method)
        )
        added.set_defaults(read=method, shown_rows=max(MAX_LIMITS.values()))
        if method is ResultReader.product_forecasts:
            added.add_argument("product_id")
        for name in options:
            added.add_argument(
                f"--{name.replace('_', '-')}", default=SUPPRESS, **_QUERY_OPTIONS[name]
            )


def _add_plan_commands(parser: ArgumentParser) -> None:
    plans = discover_plans()
    parser.formatter_class = RawDescriptionHelpFormatter
    parser.epilog = "\n".join(
        [
            "plans:",
            *[f"  {name:32}{_docstring_summary(plan)}" for name, plan in plans.items()],
        ]
    )
    parser.add_argument("plan", choices=plans, metavar="plan")
    parser.add_argument("data_dir")
    parser.add_argument("--output-dir", help="where a job keeps its tables and exports")
    parser.add_argument(
        "--save",
        metavar="FOLDER",
        help="also write the returned rows to this new Parquet folder",
    )


def _docstring_summary(function: Callable) -> str:
    return function.__doc__.splitlines()[0]
