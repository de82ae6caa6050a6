-- uses: completed_orders
WITH days AS (
    SELECT unnest(generate_series(min(order_date), DATE '2025-06-30', INTERVAL 1 DAY))::DATE AS order_day
    FROM completed_orders
),
recent AS (
    SELECT *, order_day - order_date AS age
    FROM days LEFT JOIN completed_orders ON order_date BETWEEN order_day - 27 AND order_day
)
SELECT order_day,
       count(*) FILTER (age = 0) AS orders,
       coalesce(sum(total_amount) FILTER (age = 0), 0)::DOUBLE AS revenue,
       coalesce(sum(total_amount) FILTER (age < 7), 0) / 7 AS revenue_avg_7,
       coalesce(sum(total_amount), 0) / 28 AS revenue_avg_28,
       count(DISTINCT customer_id) FILTER (age < 7) AS buyers_7,
       revenue / nullif(sum(total_amount) FILTER (age = 7), 0) AS week_ratio
FROM recent
GROUP BY order_day
