"""End-to-end pipelines that read the tables in `data_dir` and write only to `output_dir`."""

from __future__ import annotations

from collections.abc import Collection, Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.ingest.load import default_batch_id, raise_on_refusal
from tallyhouse.models.project import MODELS, RunContext
from tallyhouse.models.queries import publish_model
from tallyhouse.plans import publishing, rebuild, refresh
from tallyhouse.plans.backlog import load_backlog
from tallyhouse.plans.build import BuildReport, build_models
from tallyhouse.plans.buyers import refresh_buyers
from tallyhouse.plans.nightly import NightlyReport, run_nightly
from tallyhouse.quality.reconciliation import REVENUE_COLUMNS, reconcile_marts
from tallyhouse.quality.results import store_failing_values
from tallyhouse.quality.rules import downgrade_to_warnings, shop_rules
from tallyhouse.runlog.monitor import run_overview
from tallyhouse.schemas import CUSTOMERS, FEEDS, ORDER_ITEMS, ORDERS, Feed
from tallyhouse.settings import DEFAULT_AS_OF
from tallyhouse.sources.archive import restore_files
from tallyhouse.sources.deliveries import CSV
from tallyhouse.sources.inputs import read_base_tables, read_input
from tallyhouse.sources.warehouse import Warehouse

# The raw data is known to violate these models' rules, so their failures are non-blocking by default.
_WARN_ONLY = ("stg_customers", "stg_orders", "stg_order_items")


def _build(
    spark: SparkSession, data_dir: str, output_dir: str | None, as_of: date, **options
) -> BuildReport:
    build = build_models(
        Warehouse(spark, output_dir),
        read_base_tables(spark, data_dir),
        RunContext(as_of),
        **options,
    )
    build.raise_errors()
    return build


def _read_archived_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "stage_lines").filter(col("file_format") == CSV)


def _run_nightly_from_archive(
    spark: SparkSession, data_dir: str, output_dir: str | None, as_of: date, **options
) -> NightlyReport:
    warehouse = (
        Warehouse(spark, output_dir).adopt_base_tables(data_dir).adopt_run_log(data_dir)
    )
    with restore_files(
        _read_archived_csv(spark, data_dir).filter(col("drop_date") == as_of)
    ) as files_dir:
        report = run_nightly(
            spark,
            files_dir,
            warehouse.folder,
            as_of,
            default_batch_id(as_of),
            **options,
        )
    raise_on_refusal(report.loads.values())
    report.build.raise_errors()
    return report


def _landed(
    spark: SparkSession, data_dir: str, feeds: Iterable[Feed]
) -> dict[Feed, DataFrame]:
    return {feed: read_input(spark, data_dir, feed.landing_table) for feed in feeds}


def build_all_models(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Rebuild the four views and ten tables in dependency order, log each, and return their row counts."""
    return (
        _build(spark, data_dir, output_dir, as_of)
        .summary()
        .select("model", "layer", "materialized", "row_count")
    )


def dq_failing_values(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Build all models and list the values that fail their data quality rules, for root cause analysis."""
    build = _build(spark, data_dir, output_dir, as_of)
    return store_failing_values(build.warehouse, build.relations, shop_rules(), as_of)


def mart_reconciliation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Build the five marts that aggregate all orders, and reconcile their totals against the staged orders."""
    return reconcile_marts(
        _build(spark, data_dir, output_dir, as_of, models=REVENUE_COLUMNS).relations
    )


def gated_model_build(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
    warn_only: Collection[str] = _WARN_ONLY,
) -> DataFrame:
    """Build and test each model; a failed error-severity rule blocks its model and skips everything downstream."""
    build = _build(
        spark,
        data_dir,
        output_dir,
        as_of,
        rules=downgrade_to_warnings(shop_rules(), warn_only),
    )
    return build.summary().select(
        "model", "status", "broken_rules", "row_count", "published"
    )


def daily_elt_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Run the nightly pipeline on one day's archived files in warn-only mode; return one row per table and model."""
    return _run_nightly_from_archive(
        spark, data_dir, output_dir, as_of, warn_only=MODELS
    ).summary()


def monitored_elt_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
    warn_only: Collection[str] = _WARN_ONLY,
) -> DataFrame:
    """Run the nightly pipeline with quality gates and detailed logs; summarize each model from the log and lineage."""
    report = _run_nightly_from_archive(
        spark, data_dir, output_dir, as_of, warn_only=warn_only, log_details=True
    )
    warehouse = report.build.warehouse
    return run_overview(
        warehouse.run_log.read(), warehouse.model_refs.read(), report.batch_id
    )


def publish_for_dashboards(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Publish all models for later sessions, and return the rows of the four sorted marts, numbered in read order."""
    warehouse = Warehouse(spark, output_dir).adopt_base_tables(data_dir)
    build_models(warehouse, warehouse.base_tables(), RunContext(as_of)).raise_errors()
    return publishing.dashboard_rows(warehouse)


def rebuild_affected_models(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
    changed_feeds: Collection[str] = ("customers", "products"),
) -> DataFrame:
    """Merge the landing tables of `changed_feeds`, rebuild only downstream models, and count row changes per model."""
    feeds_by_name = {feed.name: feed for feed in FEEDS}
    landing_dfs = _landed(
        spark, data_dir, (feeds_by_name[name] for name in changed_feeds)
    )
    return rebuild.rebuild_affected(
        Warehouse(spark, output_dir).adopt_base_tables(data_dir),
        landing_dfs,
        RunContext(as_of),
    )


def load_backlog_with_restart(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill all archived CSV deliveries day by day, resuming after an interruption, with one audit row per load."""
    warehouse = Warehouse(spark, output_dir).adopt_base_tables(data_dir)
    with restore_files(_read_archived_csv(spark, data_dir)) as files_dir:
        return load_backlog(warehouse, files_dir)


def refresh_monthly_sales(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh the monthly sales mart for late-arriving, corrected and returned orders, and report the changes."""
    warehouse = Warehouse(spark, output_dir).adopt_base_tables(data_dir, ORDERS)
    return refresh.refresh_monthly_sales(
        warehouse, read_input(spark, data_dir, ORDERS.landing_table)
    )


def refresh_customer_metrics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = date(2025, 8, 1),
) -> DataFrame:
    """Merge incoming customers, orders and items, and recompute only the affected buyers in the customer mart."""
    landing_dfs = _landed(spark, data_dir, (CUSTOMERS, ORDERS, ORDER_ITEMS))
    warehouse = Warehouse(spark, output_dir).adopt_base_tables(data_dir, *landing_dfs)
    if not warehouse.model("customer_metrics").note("as_of"):
        publish_model(
            "customer_metrics", spark, str(warehouse.folder), str(warehouse.folder)
        )
    return refresh_buyers(warehouse, landing_dfs, RunContext(as_of))


def refresh_customer_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh the customer order summary, recomputing only the customers with incoming order versions."""
    warehouse = Warehouse(spark, output_dir).adopt_base_tables(data_dir, ORDERS)
    return refresh.refresh_customer_orders(
        warehouse, read_input(spark, data_dir, ORDERS.landing_table)
    )
