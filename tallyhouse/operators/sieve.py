"""Approximate membership filters on integer keys that do not shuffle the filtered rows.

The keys are hashed into a bitmap of bounded size, which is broadcast regardless of the key count. More keys only
mean more false positives for the exact join that follows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, expr

# At most about a million 64-bit words. The size is prime so that ids with a fixed stride still use all bits.
BITMAP_BITS = (1 << 26) - 5


def bitmap_semi_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return all rows whose key is in the single-column `keys_df`, plus some false positives. Nulls never match."""
    return _bitmap_join(df, keys_df, "left_semi")


def bitmap_anti_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows that `bitmap_semi_join` filters out."""
    return _bitmap_join(df, keys_df, "left_anti")


def _bitmap_join(df: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    bit_index = f"int(pmod(`{keys_df.columns[0]}`, {BITMAP_BITS}))"
    word_index = expr(f"shiftright({bit_index}, 6)")
    mask = expr(f"shiftleft(1L, {bit_index} & 63)")
    bitmap = keys_df.groupBy(word_index.alias("_word")).agg(bit_or(mask).alias("_bits"))
    return df.join(
        broadcast(bitmap),
        (word_index == col("_word")) & (mask.bitwiseAND(col("_bits")) != 0),
        how,
    )
