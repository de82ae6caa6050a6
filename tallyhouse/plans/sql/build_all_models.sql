-- uses: stg_customers, stg_orders, stg_order_items, stg_products, int_customer_order_summary, buyer_metrics
-- uses: customer_order_summary, customer_retention_churn, customers_summary, geographical_performance
-- uses: monthly_sales_summary, order_items_summary, payment_method_analysis, products_performance
WITH sizes (model, layer, row_count) AS (
    SELECT 'stg_customers', 'staging', count(*) FROM stg_customers
    UNION ALL SELECT 'stg_orders', 'staging', count(*) FROM stg_orders
    UNION ALL SELECT 'stg_order_items', 'staging', count(*) FROM stg_order_items
    UNION ALL SELECT 'stg_products', 'staging', count(*) FROM stg_products
    UNION ALL SELECT 'int_customer_order_summary', 'intermediate', count(*) FROM int_customer_order_summary
    UNION ALL SELECT 'customer_metrics', 'mart', count(*) FROM buyer_metrics
    UNION ALL SELECT 'customer_order_summary', 'mart', count(*) FROM customer_order_summary
    UNION ALL SELECT 'customer_retention_churn', 'mart', count(*) FROM customer_retention_churn
    UNION ALL SELECT 'customers_summary', 'mart', count(*) FROM customers_summary
    UNION ALL SELECT 'geographical_performance', 'mart', count(*) FROM geographical_performance
    UNION ALL SELECT 'monthly_sales_summary', 'mart', count(*) FROM monthly_sales_summary
    UNION ALL SELECT 'order_items_summary', 'mart', count(*) FROM order_items_summary
    UNION ALL SELECT 'payment_method_analysis', 'mart', count(*) FROM payment_method_analysis
    UNION ALL SELECT 'products_performance', 'mart', count(*) FROM products_performance
)
SELECT *, if(layer = 'staging', 'view', 'table') AS materialized FROM sizes
