-- Completed orders with a customer and a date.
-- uses: completed_orders
SELECT *, date_trunc('month', order_date)::DATE AS month
FROM completed_orders
WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
