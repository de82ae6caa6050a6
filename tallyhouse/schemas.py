"""Explicit schemas for the four feeds and the other input tables. Schemas are never inferred."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BIGINT = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
STRING = StringType()
TIMESTAMP = TimestampType()


def build_schema(*schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of `schemas`, followed by the named `columns`."""
    extra_fields = [StructField(name, data_type) for name, data_type in columns.items()]
    return StructType(
        [column for schema in schemas for column in schema] + extra_fields
    )


@dataclass(frozen=True)
class Feed:
    """A source feed delivered by the shop. The first column is its business key."""

    name: str
    schema: StructType = field(repr=False)

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def key(self) -> str:
        return self.columns[0]

    @property
    def value_columns(self) -> list[str]:
        return self.columns[1:]

    @property
    def base_table(self) -> str:
        return f"shop_{self.name}"

    @property
    def base_schema(self) -> StructType:
        """The feed schema plus the batch ID of the run that last wrote each row."""
        return build_schema(self.schema, batch_id=STRING)

    @property
    def landing_table(self) -> str:
        return f"{self.name}_raw"

    @property
    def landing_schema(self) -> StructType:
        """The feed schema, preceded by the row ID and ingestion timestamp assigned by the loader."""
        return build_schema(
            build_schema(landing_id=BIGINT, landed_at=TIMESTAMP), self.schema
        )


ORDERS = Feed(
    "orders",
    build_schema(
        order_id=BIGINT,
        customer_id=BIGINT,
        order_date=DATE,
        shipping_address=STRING,
        order_status=STRING,
        payment_method=STRING,
        total_amount=DecimalType(16, 4),
    ),
)

ORDER_ITEMS = Feed(
    "order_items",
    build_schema(
        order_item_id=BIGINT,
        order_id=BIGINT,
        product_id=BIGINT,
        quantity=INT,
        unit_price=DecimalType(12, 2),
        discount=DecimalType(4, 2),
    ),
)

CUSTOMERS = Feed(
    "customers",
    build_schema(
        customer_id=BIGINT,
        first_name=STRING,
        last_name=STRING,
        email=STRING,
        gender=STRING,
        date_of_birth=DATE,
        registration_date=DATE,
        country=STRING,
        city=STRING,
    ),
)

PRODUCTS = Feed(
    "products",
    build_schema(
        product_id=BIGINT,
        product_name=STRING,
        category=STRING,
        brand=STRING,
        price=DecimalType(12, 2),
        currency=STRING,
        is_active=BOOLEAN,
    ),
)

# A run commits its loads in this order.
FEEDS = (ORDERS, ORDER_ITEMS, CUSTOMERS, PRODUCTS)

RUN_LOG_SCHEMA = build_schema(
    unique_id=STRING,
    model_name=STRING,
    status=STRING,
    execution_time=DOUBLE,
    execution_date=TIMESTAMP,
    batch_id=STRING,
)

INPUT_TABLES: dict[str, StructType] = {
    **{feed.base_table: feed.base_schema for feed in FEEDS},
    **{feed.landing_table: feed.landing_schema for feed in FEEDS},
    "stage_lines": build_schema(
        line_id=BIGINT,
        file_name=STRING,
        feed=STRING,
        file_format=STRING,
        drop_date=DATE,
        line_no=INT,
        line=STRING,
    ),
    "run_results": build_schema(batch_id=STRING, logged_at=TIMESTAMP, document=STRING),
    "run_log": RUN_LOG_SCHEMA,
    "model_refs": build_schema(model_name=STRING, parent_name=STRING),
}
