-- uses: monthly_sales_summary, order_items_summary, customer_retention_churn
WITH checked (model, result) AS (
    SELECT 'monthly_sales_summary', unnest([
        ('month', 'unique', count(DISTINCT month) FILTER (
            month IN (SELECT month FROM monthly_sales_summary GROUP BY 1 HAVING count(*) > 1))),
        ('month', 'not_null', count(*) - count(month)),
        ('month', 'between', count(*) FILTER (month NOT BETWEEN DATE '2015-01-01' AND DATE '2025-07-01')),
        ('total_orders', 'not_null', count(*) - count(total_orders)),
        ('total_orders', 'between', count(*) FILTER (total_orders NOT BETWEEN 0 AND 100000)),
        ('total_spent', 'not_null', count(*) - count(total_spent)),
        ('total_spent', 'between', count(*) FILTER (total_spent NOT BETWEEN 0 AND 50000000)),
        ('avg_order_value', 'not_null', count(*) - count(avg_order_value)),
        ('avg_order_value', 'between', count(*) FILTER (avg_order_value NOT BETWEEN 0 AND 10000)),
        ('unique_customers', 'not_null', count(*) - count(unique_customers)),
        ('unique_customers', 'between', count(*) FILTER (unique_customers NOT BETWEEN 0 AND 100000))
    ]) FROM monthly_sales_summary
    UNION ALL
    SELECT 'order_items_summary', unnest([
        ('order_day', 'unique', count(DISTINCT order_day) FILTER (
            order_day IN (SELECT order_day FROM order_items_summary GROUP BY 1 HAVING count(*) > 1))),
        ('order_day', 'not_null', count(*) - count(order_day)),
        ('order_day', 'between', count(*) FILTER (order_day NOT BETWEEN DATE '2015-01-01' AND DATE '2025-07-01')),
        ('total_quantity', 'not_null', count(*) - count(total_quantity)),
        ('total_quantity', 'between', count(*) FILTER (total_quantity NOT BETWEEN 0 AND 1000000)),
        ('total_revenue', 'not_null', count(*) - count(total_revenue)),
        ('total_revenue', 'between', count(*) FILTER (total_revenue NOT BETWEEN 0 AND 5000000)),
        ('total_discount', 'not_null', count(*) - count(total_discount)),
        ('total_discount', 'between', count(*) FILTER (total_discount NOT BETWEEN 0 AND 1000000)),
        ('total_order_items', 'not_null', count(*) - count(total_order_items)),
        ('total_order_items', 'between', count(*) FILTER (total_order_items NOT BETWEEN 1 AND 100000))
    ]) FROM order_items_summary
    UNION ALL
    SELECT 'customer_retention_churn', unnest([
        ('activity_month', 'unique', count(DISTINCT activity_month) FILTER (
            activity_month IN (SELECT activity_month FROM customer_retention_churn GROUP BY 1 HAVING count(*) > 1))),
        ('activity_month', 'not_null', count(*) - count(activity_month)),
        ('new_customers', 'not_null', count(*) - count(new_customers)),
        ('retained_customers', 'not_null', count(*) - count(retained_customers)),
        ('total_active_customers_this_month', 'not_null', count(*) - count(total_active_customers_this_month)),
        ('total_active_customers_last_month', 'not_null', count(*) - count(total_active_customers_last_month))
    ]) FROM customer_retention_churn
)
SELECT model, result[1] AS column_name, result[2] AS rule, result[3] AS failures, failures = 0 AS passed,
       'error' AS severity
FROM checked
