-- uses: payment_method_analysis, products_performance, geographical_performance
WITH checked (model, result) AS (
    SELECT 'payment_method_analysis', unnest([
        ('payment_method', 'not_null', count(*) - count(payment_method)),
        ('payment_method', 'unique', count(DISTINCT payment_method) FILTER (
            payment_method IN (SELECT payment_method FROM payment_method_analysis GROUP BY 1 HAVING count(*) > 1))),
        ('payment_method', 'in_set',
         count(*) FILTER (payment_method NOT IN ('bank_transfer', 'paypal', 'Cash on Delivery', 'credit_card'))),
        ('total_orders', 'not_null', count(*) - count(total_orders)),
        ('total_orders', 'between', count(*) FILTER (total_orders NOT BETWEEN 0 AND 1000000)),
        ('total_revenue', 'not_null', count(*) - count(total_revenue)),
        ('total_revenue', 'between', count(*) FILTER (total_revenue NOT BETWEEN 0 AND 100000000))
    ]) FROM payment_method_analysis
    UNION ALL
    SELECT 'products_performance', unnest([
        ('product_id', 'not_null', count(*) - count(product_id)),
        ('total_units_sold', 'not_null', count(*) - count(total_units_sold)),
        ('gross_revenue', 'not_null', count(*) - count(gross_revenue)),
        ('net_revenue', 'not_null', count(*) - count(net_revenue)),
        ('product_id', 'unique', count(DISTINCT product_id) FILTER (
            product_id IN (SELECT product_id FROM products_performance GROUP BY 1 HAVING count(*) > 1))),
        ('total_units_sold', 'between', count(*) FILTER (total_units_sold < 0)),
        ('gross_revenue', 'between', count(*) FILTER (gross_revenue < 0)),
        ('net_revenue', 'between', count(*) FILTER (net_revenue < 0)),
        ('average_discount_rate_on_product', 'not_null', count(*) - count(average_discount_rate_on_product)),
        ('average_discount_rate_on_product', 'between',
         count(*) FILTER (average_discount_rate_on_product NOT BETWEEN 0 AND 1))
    ]) FROM products_performance
    UNION ALL
    SELECT 'geographical_performance', unnest([
        ('country', 'not_null', count(*) - count(country))
    ]) FROM geographical_performance
)
SELECT model, result[1] AS column_name, result[2] AS rule, result[3] AS failures, failures = 0 AS passed,
       'error' AS severity
FROM checked
