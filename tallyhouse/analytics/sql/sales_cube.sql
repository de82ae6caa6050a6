-- uses: completed_orders
WITH located AS (
    SELECT *, date_trunc('month', order_date)::DATE AS month
    FROM completed_orders
    LEFT JOIN (SELECT customer_id, min(country) AS country FROM shop_customers GROUP BY ALL) USING (customer_id)
)
SELECT grouping(month, country, payment_method)::INT AS rolled_up, month, country, payment_method,
       count(*) AS total_orders,
       coalesce(sum(total_amount), 0)::DOUBLE AS total_revenue,
       count(DISTINCT customer_id) AS unique_customers
FROM located
GROUP BY CUBE (month, country, payment_method)
HAVING count(*) > 0
