-- uses: customer_order_summary, customers_summary
WITH checked (model, result) AS (
    SELECT 'customer_order_summary', unnest([
        ('customer_id', 'not_null', count(*) - count(customer_id)),
        ('total_spent', 'not_null', count(*) - count(total_spent)),
        ('total_spent', 'between', count(*) FILTER (total_spent NOT BETWEEN 0 AND 1000000)),
        ('avg_order_value', 'not_null', count(*) - count(avg_order_value)),
        ('avg_order_value', 'between', count(*) FILTER (avg_order_value NOT BETWEEN 0 AND 5000)),
        ('first_order_date', 'not_null', count(*) - count(first_order_date)),
        ('first_order_date', 'between',
         count(*) FILTER (first_order_date NOT BETWEEN DATE '2015-01-01' AND DATE '2025-07-01')),
        ('last_order_date', 'not_null', count(*) - count(last_order_date)),
        ('last_order_date', 'between',
         count(*) FILTER (last_order_date NOT BETWEEN DATE '2015-01-01' AND DATE '2025-07-01'))
    ]) FROM customer_order_summary
    UNION ALL
    SELECT 'customers_summary', unnest([
        ('customer_id', 'not_null', count(*) - count(customer_id)),
        ('full_name', 'not_null', count(*) - count(full_name)),
        ('email', 'not_null', count(*) - count(email)),
        ('email_domain', 'not_null', count(*) - count(email_domain)),
        ('country', 'not_null', count(*) - count(country)),
        ('customer_id', 'unique', count(DISTINCT customer_id) FILTER (
            customer_id IN (SELECT customer_id FROM customers_summary GROUP BY 1 HAVING count(*) > 1))),
        ('email', 'unique', count(DISTINCT email) FILTER (
            email IN (SELECT email FROM customers_summary GROUP BY 1 HAVING count(*) > 1))),
        ('customer_id', 'relationships', count(*) FILTER (customer_id NOT IN (SELECT customer_id FROM stg_customers))),
        ('age', 'not_null', count(*) - count(age)),
        ('age', 'between', count(*) FILTER (age NOT BETWEEN 18 AND 100)),
        ('registration_date', 'not_null', count(*) - count(registration_date)),
        ('registration_date', 'between',
         count(*) FILTER (registration_date NOT BETWEEN DATE '1995-01-01' AND DATE '2025-07-01'))
    ]) FROM customers_summary
)
SELECT model, result[1] AS column_name, result[2] AS rule, result[3] AS failures, failures = 0 AS passed,
       'error' AS severity
FROM checked
