WITH mentions AS (
    SELECT batch_id, 'log' AS place, status, execution_date FROM run_log
    UNION ALL BY NAME SELECT batch_id, 'orders' AS place FROM shop_orders
    UNION ALL BY NAME SELECT batch_id, 'items' AS place FROM shop_order_items
    UNION ALL BY NAME SELECT batch_id, 'customers' AS place FROM shop_customers
    UNION ALL BY NAME SELECT batch_id, 'products' AS place FROM shop_products
)
SELECT batch_id,
       count(*) FILTER (place = 'orders') AS order_rows,
       count(*) FILTER (place = 'items') AS item_rows,
       count(*) FILTER (place = 'customers') AS customer_rows,
       count(*) FILTER (place = 'products') AS product_rows,
       count(*) FILTER (place = 'log') AS log_rows,
       count(*) FILTER (status IN ('error', 'fail')) AS failed_log_rows,
       max(execution_date) AS logged_at
FROM mentions
GROUP BY ALL
