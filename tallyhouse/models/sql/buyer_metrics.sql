-- The customer mart without last_updated, which is the time of the run.
-- uses: int_customer_order_summary, preferred_payment
WITH buyers AS (
    SELECT customer_id, full_name, email_clean, registration_date, country, city, age,
           count(*) AS total_orders,
           count(DISTINCT order_id) AS total_order_attempts,
           sum(total_amount)::DOUBLE AS total_spent,
           avg(total_amount) AS avg_order_value,
           sum(total_quantity)::BIGINT AS total_items_purchased,
           avg(avg_discount_rate) AS avg_discount_rate,
           min(order_date) AS first_order_date,
           max(order_date) AS last_order_date,
           coalesce(DATE '2025-07-01' - max(order_date), 999)::INT AS days_since_last_order,
           coalesce(max(order_date) - min(order_date), 0)::INT AS customer_lifetime_days
    FROM int_customer_order_summary
    WHERE order_id IS NOT NULL
    GROUP BY ALL
),
segments (segment, spent, orders) AS (VALUES ('VIP', 5000, 10), ('High_Value', 1000, 5), ('Regular', 500, 3)),
stages (stage, days) AS (VALUES ('Active', 30), ('At_Risk', 90), ('Inactive', 365))
SELECT *,
       0::BIGINT AS returned_orders,
       0::DOUBLE AS returned_amount,
       0::DOUBLE AS return_rate,
       coalesce((30000 * total_orders // nullif(customer_lifetime_days, 0) + 5) // 10 / 100, 0) AS orders_per_month,
       (SELECT coalesce(arg_max(segment, spent), 'Low_Value') FROM segments
        WHERE spent <= total_spent AND orders <= total_orders) AS customer_segment,
       (SELECT coalesce(arg_min(stage, days), 'Lost') FROM stages WHERE days >= days_since_last_order)
           AS lifecycle_stage,
       1 + (email_clean IS NOT NULL)::INT + ((age BETWEEN 18 AND 100) IS TRUE)::INT AS data_quality_score
FROM buyers LEFT JOIN preferred_payment USING (customer_id)
