-- uses: buyer_metrics
SELECT * EXCLUDE (spent),
       spent::DOUBLE AS total_spent,
       spent / nullif(sum(spent) OVER (PARTITION BY country), 0) AS spend_share
FROM (
    SELECT country, customer_segment, lifecycle_stage,
           count(DISTINCT customer_id) AS customers,
           count(DISTINCT customer_id) FILTER (email_clean <> '') AS reachable_customers,
           sum(total_orders)::BIGINT AS total_orders,
           sum(total_items_purchased)::BIGINT AS total_items_purchased,
           coalesce(sum(total_spent::DECIMAL(28, 4)), 0) AS spent
    FROM buyer_metrics
    GROUP BY ALL
)
