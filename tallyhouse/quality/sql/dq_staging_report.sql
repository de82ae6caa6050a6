-- uses: stg_customers, stg_orders, stg_order_items, stg_products
WITH checked (model, result) AS (
    SELECT 'stg_customers', unnest([
        ('customer_id', 'unique', count(DISTINCT customer_id) FILTER (
            customer_id IN (SELECT customer_id FROM stg_customers GROUP BY 1 HAVING count(*) > 1))),
        ('customer_id', 'not_null', count(*) - count(customer_id)),
        ('email', 'not_null', count(*) - count(email)),
        ('registration_date', 'not_null', count(*) - count(registration_date)),
        ('email', 'regex', count(*) FILTER (email NOT SIMILAR TO '[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}')),
        ('registration_date', 'type_list', (typeof(min(registration_date)) <> 'DATE')::BIGINT)
    ]) FROM stg_customers
    UNION ALL
    SELECT 'stg_orders', unnest([
        ('total_amount', 'between', count(*) FILTER (total_amount NOT BETWEEN 0.01 AND 1000000))
    ]) FROM stg_orders
    UNION ALL
    SELECT 'stg_order_items', unnest([
        ('quantity', 'not_null', count(*) - count(quantity)),
        ('quantity', 'between', count(*) FILTER (quantity NOT BETWEEN 0 AND 1000))
    ]) FROM stg_order_items
    UNION ALL
    SELECT 'stg_products', unnest([
        ('product_id', 'not_null', count(*) - count(product_id))
    ]) FROM stg_products
)
SELECT model, result[1] AS column_name, result[2] AS rule, result[3] AS failures, failures = 0 AS passed,
       'error' AS severity
FROM checked
