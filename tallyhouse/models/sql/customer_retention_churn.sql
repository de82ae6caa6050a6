-- uses: completed_orders, distinct_customers
WITH visits AS (
    SELECT DISTINCT customer_id, date_trunc('month', order_date)::DATE AS activity_month
    FROM completed_orders SEMI JOIN distinct_customers USING (customer_id)
),
judged AS (
    SELECT activity_month,
           activity_month IS NOT NULL AND NOT EXISTS (
               FROM visits AS earlier
               WHERE earlier.customer_id = visits.customer_id AND earlier.activity_month < visits.activity_month
           ) AS is_new
    FROM visits
)
SELECT activity_month,
       count(*) FILTER (is_new) AS new_customers,
       count(*) FILTER (NOT is_new) AS retained_customers,
       count(*) AS total_active_customers_this_month,
       coalesce(lag(count(*)) OVER (ORDER BY activity_month NULLS LAST), 0) AS total_active_customers_last_month
FROM judged
GROUP BY activity_month
