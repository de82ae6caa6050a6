"""Column profiling to help choose and tune data quality rules."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, expr, inline, lit

# 2^14 registers per HyperLogLog sketch give a standard error of 0.8%.
_SKETCH_BITS = 14


def profile_columns(table_name: str, df: DataFrame) -> DataFrame:
    """Compute exact row, null and empty string counts and an approximate distinct count per column, in one scan."""

    def build_stats_sql(name: str, data_type: str) -> str:
        empty_count_sql = f"count_if(`{name}` = '')" if data_type == "string" else "0L"
        # Hash the values first: HLL sketches do not support dates or decimals, and they ignore empty strings.
        hash_sql = f"if(`{name}` IS NULL, NULL, xxhash64(`{name}`))"
        return f"""struct(
            '{name}' AS column_name,
            count(*) AS row_count,
            count(*) - count(`{name}`) AS null_count,
            {empty_count_sql} AS empty_count,
            hll_sketch_estimate(hll_sketch_agg({hash_sql}, {_SKETCH_BITS})) AS distinct_estimate
        )"""

    column_stats = array(
        *(expr(build_stats_sql(name, data_type)) for name, data_type in df.dtypes)
    )
    return df.agg(column_stats.alias("columns")).select(
        lit(table_name).alias("table_name"), inline("columns")
    )
