"""Operations on time series with one row per day or month.

Their size is bounded by the date range rather than the data volume, so it is safe to sort them in a single window.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from typing import Literal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    lead,
    lit,
    sequence,
    when,
)


def fill_calendar(
    df: DataFrame,
    date_col: str,
    unit: Literal["day", "month"],
    through: Column | date,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Fill in missing periods from the first one up to and including `through`, setting their measures to 0.

    If `keys` is given, each group is filled as a separate series.
    """
    step = expr(f"INTERVAL 1 {unit}")
    next_period = lead(date_col).over(Window.partitionBy(*keys).orderBy(date_col))
    periods = (
        df.withColumn("_through", lit(through))
        .filter(col(date_col) <= col("_through"))
        .withColumn("_gap_end", coalesce(next_period - step, "_through").cast("date"))
        .withColumn("_period", explode(sequence(date_col, "_gap_end", step)))
    )
    is_original = col("_period") == col(date_col)
    measures = [name for name in df.columns if name not in (*keys, date_col)]
    filled = (
        when(is_original, col(name)).otherwise(0).alias(name) for name in measures
    )
    return periods.select(*keys, col("_period").alias(date_col), *filled)


def lag_by_periods(value: Column | str, periods: int, window: WindowSpec) -> Column:
    """Return the value exactly `periods` earlier, or null if missing. `window` must be ordered by period number."""
    return F.max(value).over(window.rangeBetween(-periods, -periods))
