"""Factories for synthetic base table rows. Defaults pass every validation rule; keyword arguments override them."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.schemas import FEEDS
from tests.support import frame

TODAY = date(2025, 7, 1)


def customer(customer_id: int | None, **values) -> dict:
    return {
        "customer_id": customer_id,
        "first_name": "Kim",
        "last_name": "Lee",
        "email": f"kim{customer_id}@shop.example",
        "date_of_birth": date(1990, 5, 5),
        "registration_date": date(2020, 1, 1),
        "country": "Aland",
        "city": "Port",
        "batch_id": "old",
    } | values


def order(order_id: int | None, **values) -> dict:
    return {
        "order_id": order_id,
        "customer_id": 1,
        "order_date": date(2025, 6, 1),
        "order_status": "completed",
        "payment_method": "paypal",
        "total_amount": Decimal(100),
        "batch_id": "old",
    } | values


def item(order_item_id: int | None, **values) -> dict:
    return {
        "order_item_id": order_item_id,
        "order_id": 1,
        "product_id": 1,
        "quantity": 2,
        "unit_price": Decimal(50),
        "discount": Decimal("0.10"),
        "batch_id": "old",
    } | values


def product(product_id: int | None, **values) -> dict:
    return {
        "product_id": product_id,
        "product_name": "Lamp",
        "category": "Home",
        "batch_id": "old",
    } | values


def base_tables(spark: SparkSession, **rows: Iterable[dict]) -> dict[str, DataFrame]:
    """Build the four base tables from rows keyed by feed name. Omitted feeds get one default row with matching keys."""
    rows = {
        "orders": [order(1)],
        "order_items": [item(1)],
        "customers": [customer(1)],
        "products": [product(1)],
    } | rows
    return {
        feed.base_table: frame(spark, feed.base_schema, rows[feed.name])
        for feed in FEEDS
    }
