"""Mixing sources to target weights by repeating and thinning their documents. Built-in functions only.

Sizes are added up per source before the shuffle, and each document then decides alone how often it is emitted.
So a source that holds most of the corpus costs no more than any other, and no text is sorted or ranked.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    isnull,
    least,
    lit,
    regexp_count,
    when,
)

from tallyhouse.llm.bounded import join_lookup, hash_uniform, temp_column_name
from tallyhouse.llm.texts import WORD
from tallyhouse.operators.ordered import in_order, total
from tallyhouse.sources.scratch import materialize


def word_count(text: Column | str = "text") -> Column:
    """The number of words, 0 for null."""
    return regexp_count(coalesce(text, lit("")), lit(WORD)).cast("long")


def compute_source_sizes(docs: DataFrame, size: Column) -> DataFrame:
    """Each `source`, null being one like any other, with the sum of its documents' `size` as `source_size`."""
    return materialize(
        docs.groupBy("source").agg(coalesce(F.sum(size), lit(0)).alias("source_size")),
        "sources",
    )


def assign_weights_round_robin(
    sources: DataFrame, weights: Sequence[float]
) -> DataFrame:
    """Hand out the `weights` again and again as `weight`, to the sources in code point order with null last."""
    ordered = in_order(
        sources.withColumn("unnamed", isnull("source")), [], ["unnamed", "source"]
    )
    ranked = ordered.fold(earlier={"place": total(lit(1))}).rows
    turn = (col("place") % len(weights)).cast("int")
    return ranked.select(
        "source",
        "source_size",
        lit([float(weight) for weight in weights])[turn].alias("weight"),
    )


def compute_sampling_rates(
    weighted: DataFrame, share: float = 1.0, max_rate: float = 3.0
) -> DataFrame:
    """For sources with a `source_size` and a `weight`, the `target` size and the `rate` of repetition that gives it.

    The targets share `share` times the size of the corpus by weight. None exceeds `max_rate` times its source, and
    what that cuts off is shared by the others, again by weight. A source without size or weight gets nothing.
    """
    sources = weighted.select(
        "source", "source_size", greatest("weight", lit(0.0)).alias("weight")
    )
    cap = max_rate * col("source_size")
    target = least(
        cap, col("weight") * _size_per_weight(sources.withColumn("cap", cap), share)
    )
    rate = (
        when(target < cap, target / col("source_size"))
        .when(target > 0, max_rate)
        .otherwise(0.0)
    )
    return materialize(sources.withColumns({"target": target, "rate": rate}), "rates")


def _size_per_weight(sources: DataFrame, share: float) -> float:
    """What one unit of weight is worth after all resharing.

    Sources reach their caps in the order of cap per weight. Assuming that just those before some source are capped
    never overstates what is left for each unit of the remaining weight, and is exact at the first uncapped one.
    """
    budget = share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    sharing = sources.filter("weight > 0").withColumn(
        "room", col("cap") / col("weight")
    )
    ordered = in_order(sharing, [], ["room", "source"])
    shares = ordered.fold(
        earlier={"capped": total(col("cap"))}, later={"later": total(col("weight"))}
    ).rows
    return (
        shares.agg(
            F.max((budget - col("capped")) / (col("weight") + col("later")))
        ).first()[0]
        or 0.0
    )


def with_copy_counts(docs: DataFrame, rates: DataFrame, seed: int = 0) -> DataFrame:
    """The documents with the columns of their source's plan and the number of `copies` that the mix takes.

    That is the whole part of the rate, and one more with the probability of its fraction. The draw depends only on
    `seed` and `doc_id`, so reruns agree, as do rows with the same id, null included. A source that `rates` lacks
    gets no copies. Columns that have the name of an added one are replaced.
    """
    planned = join_lookup(docs, rates, {"source": col("source")}, "left")
    return planned.withColumn("copies", _copy_count(col("rate"), seed))


def resample_documents(docs: DataFrame, rates: DataFrame, seed: int = 0) -> DataFrame:
    """Each row of `docs`, with all of its columns unchanged, as often as `with_copies` says."""
    rate = temp_column_name()
    copy = temp_column_name()
    planned = join_lookup(
        docs,
        rates.select("source", col("rate").alias(rate)),
        {"source": col("source")},
        "left",
    )
    return planned.withColumn(
        copy, explode(array_repeat(lit(0), _copy_count(col(rate), seed)))
    ).drop(rate, copy)


def _copy_count(rate: Column, seed: int) -> Column:
    extra = hash_uniform(lit(seed), "doc_id") < rate - floor(rate)
    return coalesce(floor(rate) + extra.cast("int"), lit(0)).cast("int")
