"""Staging views that filter invalid rows from the base tables and add columns shared by downstream models."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, dayofmonth, isnotnull, lit, lower, month, year

from tallyhouse.functions.dates import calendar_age, days_since
from tallyhouse.functions.money import discount_amount, gross_amount, net_amount
from tallyhouse.functions.numbers import as_double
from tallyhouse.functions.text import full_name
from tallyhouse.schemas import CUSTOMERS, ORDER_ITEMS, ORDERS, PRODUCTS

# Order status values, exactly as they appear in the source data.
COMPLETED = "completed"
RETURNED = "returned"
CANCELLED = "cancelled"

# Registration dates on or before this date are placeholders, not real sign-ups.
LAST_IMPLAUSIBLE_REGISTRATION = date(1995, 1, 1)


def _null_as_false(condition: Column) -> Column:
    """Return the condition as a boolean column, treating null as false."""
    return condition.eqNullSafe(True)


def completed_orders(orders: DataFrame) -> DataFrame:
    """Return completed orders with a non-null id. Duplicates are preserved."""
    return orders.filter(
        f"order_id IS NOT NULL AND order_status = '{COMPLETED}'"
    ).select(ORDERS.columns)


def filter_items_with_id(items: DataFrame) -> DataFrame:
    """Return order items with a non-null id. Duplicates are preserved."""
    return items.filter("order_item_id IS NOT NULL").select(ORDER_ITEMS.columns)


def filter_valid_customers(customers: DataFrame) -> DataFrame:
    """Return customers with a non-null id and a valid registration date, preserving all columns and duplicates."""
    has_valid_registration = col("registration_date") > LAST_IMPLAUSIBLE_REGISTRATION
    return customers.filter(col("customer_id").isNotNull() & has_valid_registration)


def distinct_customers(customers: DataFrame) -> DataFrame:
    """Return valid customers without exact duplicates. Rows that share an id but differ elsewhere are all kept."""
    return filter_valid_customers(customers).select(CUSTOMERS.columns).distinct()


def stg_customers(customers: DataFrame, as_of: date) -> DataFrame:
    """Return valid, deduplicated customers with name, email, age and completeness columns."""
    return distinct_customers(customers).select(
        "customer_id",
        "first_name",
        "last_name",
        full_name("first_name", "last_name").alias("full_name"),
        "email",
        lower("email").alias("email_clean"),
        "gender",
        "date_of_birth",
        "registration_date",
        "country",
        "city",
        _null_as_false(col("email") != "").alias("has_valid_email"),
        isnotnull("date_of_birth").alias("has_birth_date"),
        calendar_age("date_of_birth", as_of).alias("age"),
        days_since("registration_date", as_of).alias("days_since_registration"),
    )


def stg_orders(orders: DataFrame) -> DataFrame:
    """Return completed orders with date parts. Other statuses are filtered out, so `order_category` is constant."""
    return completed_orders(orders).withColumns(
        {
            "is_negative_amount": _null_as_false(col("total_amount") < 0),
            "order_category": lit("successful"),
            "order_year": year("order_date"),
            "order_month": month("order_date"),
            "order_day": dayofmonth("order_date"),
        }
    )


def stg_order_items(items: DataFrame) -> DataFrame:
    """Return order items with derived amounts. Invalid quantities and prices are flagged, not dropped."""
    return filter_items_with_id(items).withColumns(
        {
            "gross_amount": as_double(gross_amount()),
            "discount_amount": as_double(discount_amount()),
            "net_amount": as_double(net_amount()),
            "has_invalid_quantity": _null_as_false(col("quantity") <= 0),
            "has_invalid_price": _null_as_false(col("unit_price") <= 0),
        }
    )


def stg_products(products: DataFrame) -> DataFrame:
    """Return the full product catalog, renaming `price` to `unit_price` to match order items."""
    return products.select(PRODUCTS.columns).withColumnRenamed("price", "unit_price")
