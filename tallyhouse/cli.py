"""Load a web shop's daily files, build and test its marts, and report on sales, customers and runs.

Commands report any problems and exit with status 1 so that the scheduler can retry and alert.
"""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.catalog import PACKAGES, get_queries
from tallyhouse.ingest.load import COMMITTED, RECOVERED, load_feed, read_load_history
from tallyhouse.learning import serving
from tallyhouse.models.project import MODELS, RunContext
from tallyhouse.plans.backlog import load_backlog
from tallyhouse.plans.build import build_models
from tallyhouse.plans.nightly import run_nightly
from tallyhouse.plans.publishing import published_models, register_models
from tallyhouse.quality.results import (
    check_models,
    summarize_results_by_model,
    read_batch_results,
    store_failing_values,
)
from tallyhouse.quality.rules import (
    Rule,
    downgrade_to_warnings,
    parse_rules,
    shop_rules,
)
from tallyhouse.runlog.documents import (
    log_documents,
    read_document_files,
    unlogged_runs_table,
)
from tallyhouse.schemas import FEEDS
from tallyhouse.session import build_session
from tallyhouse.sources.deliveries import CSV, JSON
from tallyhouse.sources.location import Location
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming.files import (
    merge_deliveries,
    describe_rejected_deliveries,
    watch_deliveries,
)
from tallyhouse.streaming.jobs import STREAMING_JOBS

Options = argparse.Namespace
Problems = list[str]

_FEEDS = {feed.name: feed for feed in FEEDS}


def init(spark: SparkSession, options: Options) -> Problems:
    """Initialize a warehouse from existing base tables and a run log, without modifying them."""
    Warehouse(spark, options.warehouse).adopt_base_tables(options.tables).adopt_run_log(
        options.tables
    )
    return []


def nightly(spark: SparkSession, options: Options) -> Problems:
    """Load one day's four CSV feeds, rebuild and test all models, and log the run under one batch id."""
    result = run_nightly(
        spark,
        options.files,
        options.warehouse,
        options.as_of,
        options.batch_id,
        _load_rules(spark, options),
        discount_as_rate=options.discount_as_rate,
        log_details=options.log_details,
    )
    if options.database:
        register_models(result.build.warehouse, options.database)
    _show(result.summary())
    return result.problems


def backlog(spark: SparkSession, options: Options) -> Problems:
    """Load all pending daily CSV deliveries, oldest first."""
    audit_df = load_backlog(
        Warehouse(spark, options.warehouse), Location(spark, options.files)
    )
    _show(audit_df)
    incomplete_loads = audit_df.filter(
        ~audit_df.status.isin(COMMITTED, RECOVERED)
    ).collect()
    return [f"{row.feed} of {row.drop_date}: {row.status}" for row in incomplete_loads]


def load(spark: SparkSession, options: Options) -> Problems:
    """Load the pending CSV or JSON deliveries of one feed."""
    warehouse = Warehouse(spark, options.warehouse)
    files = Location(spark, options.files)
    results = load_feed(
        warehouse, files, _FEEDS[options.feed], options.format, options.changed_only
    )
    return [
        f"{options.feed} of {day}: {result.status}"
        for day, result in results.items()
        if not result.is_loaded
    ]


def loads(spark: SparkSession, options: Options) -> Problems:
    """Show the load status of each delivery, newest first."""
    _save_or_show(
        read_load_history(Warehouse(spark, options.warehouse)).orderBy(
            "drop_date", ascending=False
        ),
        options,
    )
    return []


def build(spark: SparkSession, options: Options) -> Problems:
    """Rebuild, test and publish models from the current base tables."""
    warehouse = Warehouse(spark, options.warehouse)
    context = RunContext(options.as_of, discount_as_rate=options.discount_as_rate)
    result = build_models(
        warehouse,
        warehouse.base_tables(),
        context,
        options.models,
        _load_rules(spark, options),
    )
    if options.database:
        register_models(warehouse, options.database)
    _show(result.summary())
    return result.problems


def check(spark: SparkSession, options: Options) -> Problems:
    """Run the data quality rules on the published models without rebuilding them."""
    warehouse = Warehouse(spark, options.warehouse)
    context = RunContext(options.as_of)
    relations = published_models(warehouse, context)
    rules = [
        rule for rule in _load_rules(spark, options) if rule.model in options.models
    ]
    results = check_models(warehouse, relations, rules, context)
    if options.store_failures and rules:
        store_failing_values(warehouse, relations, rules, context.as_of)
    _show(
        summarize_results_by_model(
            read_batch_results(warehouse, context.batch_id)
        ).orderBy("model")
    )
    return [result.problem for result in results if result.is_error]


def log_results(spark: SparkSession, options: Options) -> Problems:
    """Append JSON run results from other tools to the run log, skipping those already logged."""
    warehouse = Warehouse(spark, options.warehouse)
    num_invalid = log_documents(
        warehouse, read_document_files(spark, options.documents)
    )
    return (
        [
            f"{num_invalid} unusable document(s), listed in {unlogged_runs_table(warehouse).folder}"
        ]
        if num_invalid
        else []
    )


def watch(spark: SparkSession, options: Options) -> Problems:
    """Stream new CSV files into each feed's landing table, or merge them into its base table."""
    warehouse = Warehouse(spark, options.warehouse)
    start_streams = merge_deliveries if options.merge else watch_deliveries
    streams = start_streams(warehouse, Location(spark, options.files), options.every)
    if options.every:
        # Long-running streams only terminate on failure, so raise the first failure without waiting for the others.
        spark.streams.awaitAnyTermination()
    for stream in streams:
        stream.awaitTermination()
    return describe_rejected_deliveries(warehouse) if options.merge else []


def stream(spark: SparkSession, options: Options) -> Problems:
    """Run a streaming job that updates one live table from new Parquet files in its input table folders."""
    STREAMING_JOBS[options.job].follow(
        Warehouse(spark, options.warehouse), options.tables, options.every
    ).awaitTermination()
    return []


def train(spark: SparkSession, options: Options) -> Problems:
    """Train a model on the base tables and save it."""
    serving.train(Warehouse(spark, options.warehouse), options.model, options.as_of)
    return []


def predict(spark: SparkSession, options: Options) -> Problems:
    """Publish predictions from a saved model without retraining it."""
    _show(
        serving.predict(
            Warehouse(spark, options.warehouse), options.subject, options.as_of
        ),
        options.rows,
    )
    return []


def sql(spark: SparkSession, options: Options) -> Problems:
    """Run a Spark SQL statement over the published models."""
    published_models(Warehouse(spark, options.warehouse), RunContext(options.as_of))
    _save_or_show(spark.sql(options.statement), options)
    return []


def compact(spark: SparkSession, options: Options) -> Problems:
    """Compact the small files that incremental writes have left in a table."""
    Warehouse(spark, options.warehouse).table(options.table).compact(options.order)
    return []


def unused(spark: SparkSession, options: Options) -> Problems:
    """List the data folders not referenced by a table's latest version. Nothing is deleted."""
    for folder in (
        Warehouse(spark, options.warehouse).table(options.table).unused_folders()
    ):
        print(folder)
    return []


def query(spark: SparkSession, options: Options) -> Problems:
    """Run one of the built-in queries listed in this command's help."""
    query_fn = get_queries()[options.name]
    available_kwargs = {"as_of": options.as_of, "output_dir": options.output}
    kwargs = {
        name: value
        for name, value in available_kwargs.items()
        if name in inspect.signature(query_fn).parameters
    }
    _save_or_show(query_fn(spark, options.tables, **kwargs), options)
    return []


def _load_rules(spark: SparkSession, options: Options) -> list[Rule]:
    rules = (
        parse_rules(Location(spark, options.rules).read_text())
        if options.rules
        else shop_rules()
    )
    if unknown_models := sorted({rule.model for rule in rules} - set(MODELS)):
        raise ValueError(
            f"{options.rules} has rules for unknown models: {', '.join(unknown_models)}"
        )
    return downgrade_to_warnings(rules, options.warn_only)


def _show(df: DataFrame, num_rows: int = 200) -> None:
    df.show(num_rows, truncate=False)


def _save_or_show(df: DataFrame, options: Options) -> None:
    if options.save:
        df.write.parquet(options.save)
    else:
        _show(df, options.rows)


_MODEL_NAMES = {"nargs": "+", "choices": list(MODELS), "metavar": "MODEL"}

_ARGUMENTS = {
    "--warehouse": {
        "required": True,
        "help": "folder of all tables that the jobs keep",
    },
    "--files": {
        "required": True,
        "help": "folder of the deliveries, laid out as <feed>/<yyyy-MM-dd>/<file>",
    },
    "--tables": {
        "required": True,
        "help": "folder with one <name>.parquet per input table",
    },
    "--documents": {
        "required": True,
        "help": "folder with one <batch id>.json per run",
    },
    "--as-of": {
        "type": date.fromisoformat,
        "help": "the day of the run (default: today in UTC)",
    },
    "--batch-id": {
        "help": "the id of the run (default: that of the day's unfinished run, else a fresh UUID)"
    },
    "--feed": {"required": True, "choices": list(_FEEDS)},
    "--format": {"choices": [CSV, JSON], "default": CSV},
    "--models": {
        **_MODEL_NAMES,
        "default": list(MODELS),
        "help": "the models to work on (default: all)",
    },
    "--rules": {
        "help": "a TOML file of quality rules to use instead of the built-in ones"
    },
    "--warn-only": {
        **_MODEL_NAMES,
        "default": [],
        "help": "models whose broken rules hold nothing back",
    },
    "--discount-as-rate": {
        "action": "store_true",
        "help": "take a discount of 0.10 as ten percent, not ten cents",
    },
    "--database": {
        "help": "also publish each table as a view in this database of the catalog"
    },
    "--log-details": {
        "action": "store_true",
        "help": "also log each load and each rule in the run log",
    },
    "--changed-only": {
        "action": "store_true",
        "help": "leave stored rows alone that equal their record",
    },
    "--merge": {
        "action": "store_true",
        "help": "merge new and modified records into the base tables",
    },
    "--store-failures": {
        "action": "store_true",
        "help": "write the offending values to audit/failing_values",
    },
    "--every": {
        "help": "keep watching at this interval, such as '1 minute' (default: stop when caught up)"
    },
    "--order": {
        "nargs": "+",
        "default": [],
        "metavar": "COLUMN",
        "help": "give each file one range of these columns",
    },
    "--output": {
        "help": "warehouse for the tables that the query writes (default: a new scratch folder)"
    },
    "--save": {
        "help": "write the whole result as Parquet to this new folder instead of showing it"
    },
    "--rows": {
        "type": int,
        "default": 20,
        "help": "how many rows to show (default: 20)",
    },
    "statement": {"help": "a query in which each model is a view"},
    "table": {"help": "its path in the warehouse, such as audit/run_log"},
    "job": {"choices": list(STREAMING_JOBS)},
    "model": {"choices": serving.TRAINABLE_MODELS},
    "subject": {"choices": serving.PREDICTION_MODELS},
    "name": {
        "choices": list(get_queries()),
        "metavar": "name",
        "help": "one of the queries below",
    },
}

_COMMANDS = {
    init: "--warehouse --tables",
    nightly: "--warehouse --files --as-of --batch-id --rules --warn-only --discount-as-rate --database --log-details",
    backlog: "--warehouse --files",
    load: "--warehouse --files --feed --format --changed-only",
    loads: "--warehouse --save --rows",
    build: "--warehouse --as-of --models --rules --warn-only --discount-as-rate --database",
    check: "--warehouse --as-of --models --rules --warn-only --store-failures",
    log_results: "--warehouse --documents",
    watch: "--warehouse --files --every --merge",
    stream: "job --warehouse --tables --every",
    train: "model --warehouse --as-of",
    predict: "subject --warehouse --as-of --rows",
    sql: "statement --warehouse --as-of --save --rows",
    compact: "table --warehouse --order",
    unused: "table --warehouse",
    query: "name --tables --output --as-of --save --rows",
}


def _format_query_list() -> str:
    def format_section(package: str) -> str:
        return f"{package}:" + "".join(
            f"\n  {name:30} {fn.__doc__}" for name, fn in get_queries(package).items()
        )

    return "\n\n".join(map(format_section, PACKAGES))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallyhouse", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command, arguments in _COMMANDS.items():
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"),
            help=command.__doc__,
            description=command.__doc__,
            epilog=_format_query_list() if command is query else None,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        for argument in arguments.split():
            subparser.add_argument(argument, **_ARGUMENTS[argument])
        subparser.set_defaults(command=command, as_of=datetime.now(UTC).date())
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    problems = options.command(build_session(), options)
    for problem in problems:
        print(f"Problem: {problem}", file=sys.stderr)
    return 1 if problems else 0
