WITH arrivals AS (
    SELECT DISTINCT ON (order_id) *, (landed_at AT TIME ZONE 'UTC')::DATE AS landing_day,
           landing_day - order_date AS delay
    FROM orders_raw ANTI JOIN shop_orders USING (order_id)
    WHERE order_id IS NOT NULL
    ORDER BY landed_at, landing_id
)
SELECT landing_day,
       count(*) AS new_orders,
       count(*) - count(order_date) AS undated_orders,
       count(*) FILTER (delay > 1) AS late_orders,
       avg(delay) AS avg_delay_days,
       max(delay)::INT AS max_delay_days,
       coalesce(sum(total_amount) FILTER (order_status = 'completed' AND delay >= day(landing_day)), 0)::DOUBLE
           AS closed_month_revenue
FROM arrivals
GROUP BY ALL
