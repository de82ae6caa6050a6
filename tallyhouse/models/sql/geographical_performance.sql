-- uses: completed_orders, distinct_customers
SELECT country,
       city,
       count(*) AS total_orders,
       sum(total_amount)::DOUBLE AS total_revenue,
       total_revenue / count(total_amount) AS average_order_value,
       count(DISTINCT customer_id) AS unique_customers
FROM completed_orders JOIN distinct_customers USING (customer_id)
GROUP BY country, city
