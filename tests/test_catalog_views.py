"""Tests for the catalog views that dashboards use to read the marts."""

from datetime import date

from tallyhouse.plans.publishing import read_model, register_models
from tests.support import frame


def test_mart_views_preserve_declared_sort_order_in_new_session(spark, warehouse):
    geo_rows = [(None, 1), (9.0, None), (9.0, 3), (9.0, 2), (-1.0, 7)]
    monthly_rows = [(date(2024, 12, 1),), (date(2025, 1, 1),), (None,)]
    marts = {
        "geographical_performance": (
            "total_revenue double, total_orders bigint",
            geo_rows,
        ),
        "monthly_sales_summary": ("month date", monthly_rows),
    }
    for name, (schema, rows) in marts.items():
        warehouse.model(name).replace(frame(spark, schema, rows[::-1]))
    register_models(warehouse, "dashboards")

    new_session = spark.newSession()
    for name, (_, rows) in marts.items():
        assert new_session.sql(f"SELECT * FROM dashboards.{name}").collect() == rows
        assert read_model(warehouse, name).collect() == rows
