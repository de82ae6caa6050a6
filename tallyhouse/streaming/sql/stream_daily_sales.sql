-- uses: latest_orders
SELECT order_date, payment_method, count(*) AS total_orders, sum(total_amount)::DOUBLE AS total_revenue
FROM latest_orders
WHERE order_status = 'completed'
GROUP BY ALL
