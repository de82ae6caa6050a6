-- uses: int_customer_order_summary, buyer_metrics
WITH checked (model, result) AS (
    SELECT 'int_customer_order_summary', unnest([
        ('customer_id', 'not_null', count(*) - count(customer_id))
    ]) FROM int_customer_order_summary
    UNION ALL
    SELECT 'customer_metrics', unnest([
        ('customer_id', 'unique', count(DISTINCT customer_id) FILTER (
            customer_id IN (SELECT customer_id FROM buyer_metrics GROUP BY 1 HAVING count(*) > 1))),
        ('customer_id', 'relationships', count(*) FILTER (customer_id NOT IN (SELECT customer_id FROM stg_customers))),
        ('total_orders', 'not_null', count(*) - count(total_orders)),
        ('total_orders', 'between', count(*) FILTER (total_orders NOT BETWEEN 0 AND 1000)),
        ('returned_orders', 'not_null', count(*) - count(returned_orders)),
        ('returned_orders', 'between', count(*) FILTER (returned_orders NOT BETWEEN 0 AND 500)),
        ('total_spent', 'not_null', count(*) - count(total_spent)),
        ('total_spent', 'between', count(*) FILTER (total_spent NOT BETWEEN 0 AND 10000000)),
        ('avg_order_value', 'not_null', count(*) - count(avg_order_value)),
        ('avg_order_value', 'between', count(*) FILTER (avg_order_value NOT BETWEEN 0 AND 10000)),
        ('total_items_purchased', 'not_null', count(*) - count(total_items_purchased)),
        ('total_items_purchased', 'between', count(*) FILTER (total_items_purchased NOT BETWEEN 0 AND 10000)),
        ('days_since_last_order', 'not_null', count(*) - count(days_since_last_order)),
        ('days_since_last_order', 'between', count(*) FILTER (days_since_last_order NOT BETWEEN 0 AND 5000)),
        ('first_order_date', 'not_null', count(*) - count(first_order_date)),
        ('first_order_date', 'between',
         count(*) FILTER (first_order_date NOT BETWEEN DATE '2015-01-01' AND DATE '2025-07-01')),
        ('last_order_date', 'not_null', count(*) - count(last_order_date)),
        ('last_order_date', 'between',
         count(*) FILTER (last_order_date NOT BETWEEN DATE '2015-01-01' AND DATE '2025-07-01')),
        ('customer_segment', 'not_null', count(*) - count(customer_segment)),
        ('lifecycle_stage', 'not_null', count(*) - count(lifecycle_stage)),
        ('customer_segment', 'in_set',
         count(*) FILTER (customer_segment NOT IN ('VIP', 'High_Value', 'Regular', 'Low_Value', 'No_Purchase'))),
        ('lifecycle_stage', 'in_set',
         count(*) FILTER (lifecycle_stage NOT IN ('Active', 'At_Risk', 'Inactive', 'Lost', 'Never_Purchased')))
    ]) FROM buyer_metrics
)
SELECT model, result[1] AS column_name, result[2] AS rule, result[3] AS failures, failures = 0 AS passed,
       if(column_name = 'avg_order_value' AND rule = 'not_null', 'warn', 'error') AS severity
FROM checked
