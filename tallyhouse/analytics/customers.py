"""Customer analytics: return rates, audiences, RFM scores, demographics and identity resolution."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    isnotnull,
    length,
    lit,
    lower,
    trim,
    when,
)

from tallyhouse.analytics.facts import purchases
from tallyhouse.functions.dates import days_since, elapsed_age
from tallyhouse.functions.numbers import (
    as_double,
    decimal_amount,
    zero_if_null,
    safe_divide,
    rounded_ratio,
    sum_or_zero,
)
from tallyhouse.functions.text import normalize_gender
from tallyhouse.models.staging import (
    CANCELLED,
    COMPLETED,
    RETURNED,
    completed_orders,
    filter_valid_customers,
)
from tallyhouse.operators.graphs import connected_components
from tallyhouse.operators.joins import skew_join
from tallyhouse.operators.quantiles import frequency_distribution, quantile
from tallyhouse.sources.scratch import materialize

AGE_BANDS = ((18, 29), (30, 44), (45, 59), (60, 100))

# Default values that the shop's forms insert when a customer provides no email.
PLACEHOLDER_EMAILS = ("none@shop.example",)


def compute_return_rates(orders: DataFrame) -> DataFrame:
    """Compute distinct order counts by status, returned amount and return rate per customer.

    An order whose rows have conflicting statuses is counted under each of them.
    """
    statuses = (COMPLETED, RETURNED, CANCELLED)
    per_order = (
        orders.filter("order_id IS NOT NULL AND customer_id IS NOT NULL")
        .groupBy("customer_id", "order_id")
        .agg(
            *(
                bool_or(col("order_status") == status).alias(status)
                for status in statuses
            ),
            F.max(when(col("order_status") == RETURNED, col("total_amount"))).alias(
                "refund"
            ),
        )
    )
    return per_order.groupBy("customer_id").agg(
        count("*").alias("total_order_attempts"),
        *(count_if(status).alias(f"{status}_orders") for status in statuses),
        as_double(sum_or_zero("refund")).alias("returned_amount"),
        rounded_ratio(count_if(RETURNED), count("*"), places=3).alias("return_rate"),
    )


def summarize_audiences(customer_metrics: DataFrame) -> DataFrame:
    """Aggregate the customer mart by country, value segment and lifecycle stage."""
    audience_cols = ["country", "customer_segment", "lifecycle_stage"]
    metric_cols = ["total_orders", "total_items_purchased", "total_spent"]
    per_customer = (
        customer_metrics.withColumn("total_spent", decimal_amount("total_spent"))
        .groupBy(*audience_cols, "customer_id")
        .agg(
            bool_or(col("email_clean") != "").alias("is_reachable"),
            *(F.sum(name).alias(name) for name in metric_cols),
        )
    )
    return (
        per_customer.groupBy(audience_cols)
        .agg(
            count("*").alias("customers"),
            count_if("is_reachable").alias("reachable_customers"),
            *(sum_or_zero(name).alias(name) for name in metric_cols),
        )
        .withColumn(
            "spend_share",
            safe_divide(
                "total_spent", F.sum("total_spent").over(Window.partitionBy("country"))
            ),
        )
        .withColumn("total_spent", as_double("total_spent"))
    )


def compute_rfm_scores(orders: DataFrame, as_of: date, num_bins: int = 5) -> DataFrame:
    """Score each buyer from 1 to `num_bins` on recency, frequency and monetary value, relative to other buyers.

    A score increases by one for each exact quantile threshold exceeded. Using thresholds avoids ranking all buyers
    in a single task and gives tied values the same score.
    """
    buyers = purchases(orders, before=as_of).groupBy("customer_id")
    buyers = materialize(
        buyers.agg(
            days_since(F.max("order_date"), as_of).alias("recency_days"),
            count("*").alias("frequency"),
            sum_or_zero("total_amount").alias("monetary"),
        ),
        "buyers",
    )
    metrics = {
        "r_score": -col("recency_days"),
        "f_score": col("frequency"),
        "m_score": col("monetary"),
    }
    unpivoted = buyers.withColumns(metrics).unpivot([], list(metrics), "score", "merit")
    quantiles = array(
        *(quantile("merit", Fraction(i, num_bins)) for i in range(1, num_bins))
    )
    thresholds = dict(
        frequency_distribution(unpivoted, ["score"], "merit")
        .groupBy("score")
        .agg(quantiles)
        .collect()
    )
    scores = {
        score_col: sum(
            (
                (metric > threshold).cast("int")
                for threshold in thresholds.get(score_col, ())
            ),
            lit(1),
        )
        for score_col, metric in metrics.items()
    }
    return buyers.withColumns(scores).withColumn("monetary", as_double("monetary"))


def aggregate_sales_by_demographic(
    customers: DataFrame, orders: DataFrame, as_of: date
) -> DataFrame:
    """Aggregate customers, buyers and revenue by age band and gender.

    A customer ID is counted once in each group where it appears.
    """
    age = elapsed_age("date_of_birth", as_of)
    age_band = coalesce(
        *(when(age.between(low, high), f"{low}-{high}") for low, high in AGE_BANDS),
        lit("unknown"),
    )
    demographics = filter_valid_customers(customers).select(
        "customer_id",
        age_band.alias("age_band"),
        normalize_gender("gender").alias("gender_cleaned"),
    )
    spending = completed_orders(orders).groupBy("customer_id")
    spending = spending.agg(
        count("*").alias("orders"), F.sum("total_amount").alias("spent")
    )
    return (
        demographics.distinct()
        .join(spending, "customer_id", "left")
        .groupBy("age_band", "gender_cleaned")
        .agg(
            count("*").alias("customers"),
            count("orders").alias("buyers"),
            sum_or_zero("orders").alias("total_orders"),
            as_double(sum_or_zero("spent")).alias("total_spent"),
            safe_divide(count("orders"), count("*")).alias("buyer_rate"),
        )
    )


def resolve_customer_identities(
    customers: DataFrame, placeholder_emails: Collection[str] = PLACEHOLDER_EMAILS
) -> DataFrame:
    """Cluster customer IDs by person, matching transitively on email or on full name and date of birth.

    IDs that share a match key are each linked to the smallest ID with that key, rather than pairwise.
    """
    customers_with_id = customers.filter("customer_id IS NOT NULL")
    email, first_name, last_name = (
        lower(trim(name)) for name in ("email", "first_name", "last_name")
    )
    has_valid_email = email.contains("@") & ~email.isin(
        [placeholder.lower() for placeholder in placeholder_emails]
    )
    has_name_and_dob = (
        (first_name != "") & (last_name != "") & isnotnull("date_of_birth")
    )
    # The length prefix prevents a key collision between "ann marie" + "lee" and "ann" + "marie lee".
    name_key = concat_ws(
        " ", lit("name"), "date_of_birth", length(first_name), first_name, last_name
    )
    match_keys = array(
        when(has_valid_email, concat(lit("email "), email)),
        when(has_name_and_dob, name_key),
    )
    customer_keys = customers_with_id.select(
        "customer_id", explode(match_keys).alias("trait")
    ).filter("trait IS NOT NULL")
    shared_keys = (
        customer_keys.groupBy("trait")
        .agg(F.min("customer_id").alias("a"), F.max("customer_id").alias("last"))
        .filter("a < last")
    )
    components = connected_components(
        skew_join(
            customer_keys.withColumnRenamed("customer_id", "b"), shared_keys, "trait"
        )
    )

    identities = (
        customers_with_id.select("customer_id")
        .distinct()
        .join(
            components.withColumnRenamed("node", "customer_id"), "customer_id", "left"
        )
        .select("customer_id", coalesce("root", "customer_id").alias("person_id"))
    )
    linked_id_counts = components.groupBy(col("root").alias("person_id")).count()
    with_counts = skew_join(identities, linked_id_counts, "person_id", "left")
    return with_counts.select(
        "customer_id", "person_id", (zero_if_null("count") + 1).alias("cluster_size")
    )
