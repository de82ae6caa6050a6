"""Model registry and dependency graph."""

from __future__ import annotations

import uuid
from collections import UserDict
from collections.abc import Callable, Collection, Iterable, Mapping
from dataclasses import dataclass, field
from datetime import UTC, date, datetime
from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, desc_nulls_first

from tallyhouse.models import customers, sales, staging
from tallyhouse.schemas import FEEDS, Feed
from tallyhouse.sources.scratch import materialize

STAGING = "staging"
INTERMEDIATE = "intermediate"
MART = "mart"

# With this many consumers, even a filter-only view is cheaper to materialize than to rescan for each one.
_MANY_CONSUMERS_THRESHOLD = 4


def fresh_batch_id() -> str:
    return str(uuid.uuid4())


@dataclass(frozen=True)
class RunContext:
    """Parameters shared by all models in a run. The run timestamp is captured once, on creation."""

    as_of: date
    batch_id: str = field(default_factory=fresh_batch_id)
    run_time: datetime = field(default_factory=lambda: datetime.now(UTC))
    discount_as_rate: bool = False

    @property
    def settings(self) -> tuple:
        """The settings that stay the same when an interrupted run is resumed."""
        return self.as_of, self.batch_id, self.discount_as_rate


@dataclass(frozen=True)
class Model:
    """A model definition, named after its transform function.

    The transform is called with the relations in `reads` and the `RunContext` fields in `takes`. A build also waits
    for the models in `follows` to be published. `shuffles` marks a view worth materializing once for all consumers.
    `shortcut` is an equivalent model that reads only staging views. `order` lists the sort columns applied on read.
    """

    transform: Callable[..., DataFrame]
    layer: str
    reads: tuple[str, ...]
    takes: tuple[str, ...] = ()
    follows: tuple[str, ...] = ()
    shuffles: bool = False
    shortcut: Model | None = None
    order: tuple[str, ...] = ()
    descending: bool = False

    @property
    def name(self) -> str:
        return self.transform.__name__

    @property
    def is_view(self) -> bool:
        return self.layer == STAGING

    @property
    def parents(self) -> tuple[str, ...]:
        return *self.reads, *self.follows

    def in_order(self, df: DataFrame) -> DataFrame:
        """Sort by the model's `order` columns, treating null as the largest value."""
        direction = desc_nulls_first if self.descending else asc_nulls_last
        return df.orderBy(*map(direction, self.order)) if self.order else df

    def apply(
        self, relations: Mapping[str, DataFrame], context: RunContext
    ) -> DataFrame:
        options = {option: getattr(context, option) for option in self.takes}
        return self.transform(*(relations[name] for name in self.reads), **options)

    def is_shared_in(self, plan: Iterable[Model]) -> bool:
        """Return whether this view requires a shuffle and has multiple consumers in `plan`."""
        return self.shuffles and sum(self.name in model.reads for model in plan) > 1


_SALES_VIEWS = ("stg_customers", "stg_orders", "stg_order_items")

# Models are listed in topological order: each one comes after its dependencies.
MODELS: dict[str, Model] = {
    model.name: model
    for model in (
        Model(
            staging.stg_customers,
            STAGING,
            ("shop_customers",),
            takes=("as_of",),
            shuffles=True,
        ),
        Model(staging.stg_orders, STAGING, ("shop_orders",)),
        Model(staging.stg_order_items, STAGING, ("shop_order_items",)),
        Model(staging.stg_products, STAGING, ("shop_products",)),
        Model(customers.int_customer_order_summary, INTERMEDIATE, _SALES_VIEWS),
        Model(
            sales.products_performance,
            MART,
            ("stg_order_items", "stg_orders", "stg_products"),
            takes=("discount_as_rate",),
            order=("net_revenue",),
            descending=True,
        ),
        Model(
            sales.order_items_summary,
            MART,
            ("stg_order_items", "stg_orders"),
            takes=("discount_as_rate",),
        ),
        Model(
            sales.geographical_performance,
            MART,
            ("stg_orders", "stg_customers"),
            order=("total_revenue", "total_orders"),
            descending=True,
        ),
        Model(sales.monthly_sales_summary, MART, ("stg_orders",), order=("month",)),
        Model(sales.payment_method_analysis, MART, ("stg_orders",)),
        Model(customers.customers_summary, MART, ("stg_customers",), takes=("as_of",)),
        Model(customers.customer_order_summary, MART, ("stg_orders",)),
        Model(
            customers.customer_metrics,
            MART,
            ("int_customer_order_summary", "stg_orders"),
            takes=("as_of", "run_time"),
            shortcut=Model(
                customers.customer_metrics_from_staging,
                MART,
                _SALES_VIEWS,
                takes=("as_of", "run_time"),
            ),
        ),
        # Counts the same buyers as the customer mart, so it must not be published while that mart is blocked.
        Model(
            customers.customer_retention_churn,
            MART,
            ("stg_orders", "stg_customers"),
            follows=("customer_metrics",),
            order=("activity_month",),
        ),
    )
}


def resolve_dependencies(names: Collection[str]) -> list[Model]:
    """Return the named models and all models they transitively read, in build order."""
    if unknown := set(names) - set(MODELS):
        raise ValueError(f"Unknown models: {', '.join(sorted(unknown))}")
    required = set(names)
    for model in reversed(MODELS.values()):
        if model.name in required:
            required.update(model.reads)
    return [model for model in MODELS.values() if model.name in required]


def get_upstream_feeds(*names: str) -> list[Feed]:
    """Return the feeds whose base tables the named models require."""
    required = {name for model in resolve_dependencies(names) for name in model.reads}
    return [feed for feed in FEEDS if feed.base_table in required]


def get_downstream_models(feeds: Iterable[Feed]) -> list[str]:
    """Return the names of models that transitively depend on any of the feeds' base tables, in build order."""
    affected = {feed.base_table for feed in feeds}
    for name, model in MODELS.items():
        if affected.intersection(model.parents):
            affected.add(name)
    return [name for name in MODELS if name in affected]


def model_edges() -> list[dict[str, str]]:
    """Return the dependency edges between models as `model_refs` rows."""
    edges = (
        (name, parent) for name, model in MODELS.items() for parent in model.parents
    )
    return [
        {"model_name": name, "parent_name": parent}
        for name, parent in edges
        if parent in MODELS
    ]


def derive_models(
    names: Collection[str],
    base_tables: Mapping[str, DataFrame],
    context: RunContext,
    unread: Collection[str] = (),
) -> Mapping[str, DataFrame]:
    """Return the named models and their inputs as DataFrames over the base tables, without publishing them.

    Shared dependencies are materialized once to a scratch table, with the `unread` columns pruned.
    """
    return _LazyModels(names, base_tables, context, unread)


class _LazyModels(UserDict):
    """Mapping that builds each model on first access, so threads block only on the scratch tables they need."""

    def __init__(
        self,
        names: Collection[str],
        base_tables: Mapping[str, DataFrame],
        context: RunContext,
        unread: Collection[str],
    ):
        super().__init__(base_tables)
        self._context, self._unread = context, unread
        self._recipes = {model.name: model for model in resolve_dependencies(names)}
        for model in [model for model in self._recipes.values() if model.shortcut]:
            for bypassed in [
                name
                for name in model.reads
                if name not in names and not MODELS[name].is_view
            ]:
                del self._recipes[bypassed]
                self._recipes[model.name] = model.shortcut
        self._locks = {name: Lock() for name in self._recipes}

    def __contains__(self, name: object) -> bool:
        return name in self.data or name in self._recipes

    def __missing__(self, name: str) -> DataFrame:
        with self._locks[name]:
            if name not in self.data:
                df = self._recipes[name].apply(self, self._context)
                self.data[name] = (
                    materialize(df.drop(*self._unread), name)
                    if self._is_worth_keeping(name)
                    else df
                )
        return self.data[name]

    def _is_worth_keeping(self, name: str) -> bool:
        model = self._recipes[name]
        plan = self._recipes.values()
        consumer_count = sum(name in other.reads for other in plan)
        return model.is_shared_in(plan) or consumer_count >= (
            _MANY_CONSUMERS_THRESHOLD if model.is_view else 1
        )
