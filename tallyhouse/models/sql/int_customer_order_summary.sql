-- uses: stg_customers, stg_orders, order_items_rollup
SELECT customer_id, full_name, email_clean, registration_date, country, city, age,
       order_id, order_date, order_status, payment_method, total_amount, order_category,
       coalesce(COLUMNS(['items_count', 'total_quantity', 'calculated_order_value', 'avg_discount_rate']), 0)
FROM stg_customers
LEFT JOIN (SELECT * FROM stg_orders JOIN order_items_rollup USING (order_id)) USING (customer_id)
