-- uses: completed_orders, distinct_customers, buyer_metrics, customer_order_summary
-- uses: geographical_performance, monthly_sales_summary, payment_method_analysis
WITH reported (model, joins_customers, orders, revenue) AS (
    SELECT 'monthly_sales_summary', false, sum(total_orders), sum(total_spent::DECIMAL(28, 4))
    FROM monthly_sales_summary
    UNION ALL SELECT 'payment_method_analysis', false, sum(total_orders), sum(total_revenue::DECIMAL(28, 4))
    FROM payment_method_analysis
    UNION ALL SELECT 'customer_order_summary', false, sum(total_orders), sum(total_spent::DECIMAL(28, 4))
    FROM customer_order_summary
    UNION ALL SELECT 'geographical_performance', true, sum(total_orders), sum(total_revenue::DECIMAL(28, 4))
    FROM geographical_performance
    UNION ALL SELECT 'customer_metrics', true, sum(total_orders), sum(total_spent::DECIMAL(28, 4))
    FROM buyer_metrics
),
sales AS (
    SELECT total_amount, (SELECT count(*) FROM distinct_customers AS c WHERE c.customer_id = o.customer_id) AS times
    FROM completed_orders AS o
),
bridged AS (
    SELECT model,
           coalesce(orders, 0)::BIGINT AS total_orders,
           coalesce(revenue, 0) AS total_revenue,
           count(*) FILTER (joins_customers AND times = 0) AS dropped_orders,
           coalesce(sum(total_amount) FILTER (joins_customers AND times = 0), 0) AS dropped_revenue,
           coalesce(sum(times - 1) FILTER (joins_customers AND times > 1), 0)::BIGINT AS repeated_orders,
           coalesce(sum(total_amount * (times - 1)) FILTER (joins_customers AND times > 1), 0) AS repeated_revenue,
           total_orders + dropped_orders - repeated_orders - count(times) AS unexplained_orders,
           total_revenue + dropped_revenue - repeated_revenue - coalesce(sum(total_amount), 0) AS unexplained_revenue
    FROM reported LEFT JOIN sales ON true
    GROUP BY model, orders, revenue
)
SELECT model, COLUMNS('_orders'), COLUMNS('_revenue')::DOUBLE FROM bridged
