"""Customer value segments and lifecycle stages for marketing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when

# Minimum spend and minimum order count for each value segment, highest segment first.
SEGMENT_THRESHOLDS = {"VIP": (5000, 10), "High_Value": (1000, 5), "Regular": (500, 3)}
LOW_VALUE = "Low_Value"
NO_PURCHASE = "No_Purchase"

# Maximum days since the last order for each lifecycle stage.
STAGE_DAYS = {"Active": 30, "At_Risk": 90, "Inactive": 365}
LOST = "Lost"
NEVER_PURCHASED = "Never_Purchased"


def value_segment(total_spend: Column, order_count: Column) -> Column:
    """Return the highest segment for which a customer meets both the spend and order count thresholds."""
    segment_cases = (
        when((total_spend >= min_spend) & (order_count >= min_orders), segment)
        for segment, (min_spend, min_orders) in SEGMENT_THRESHOLDS.items()
    )
    return coalesce(*segment_cases, when(order_count > 0, LOW_VALUE), lit(NO_PURCHASE))


def lifecycle_stage(recency_days: Column) -> Column:
    """Map days since the last order to a lifecycle stage. A null input means the customer has never ordered."""
    stage_cases = (
        when(recency_days <= max_days, stage) for stage, max_days in STAGE_DAYS.items()
    )
    return coalesce(
        *stage_cases, when(recency_days.isNotNull(), LOST), lit(NEVER_PURCHASED)
    )
