-- uses: identified_items, purchases
WITH dated AS (
    SELECT *, date_trunc('month', order_date)::DATE AS month, order_status = 'completed' AS is_sale
    FROM shop_orders
    WHERE order_id IS NOT NULL AND order_date IS NOT NULL
),
monthly AS (
    SELECT month,
           count(*) FILTER (is_sale) AS orders,
           coalesce(sum(total_amount) FILTER (is_sale), 0) AS spent,
           count(DISTINCT customer_id) FILTER (is_sale) AS buyers,
           count(*) FILTER (order_status = 'returned') / count(*) AS return_rate
    FROM dated
    GROUP BY ALL
),
newcomers AS (SELECT min(month) AS month FROM purchases GROUP BY customer_id),
sold AS (FROM identified_items JOIN (SELECT DISTINCT order_id, month FROM dated WHERE is_sale) USING (order_id))
SELECT * EXCLUDE (spent),
       spent::DOUBLE AS revenue,
       (SELECT count(*) FROM newcomers WHERE month = m.month) AS new_buyers,
       (SELECT coalesce(sum(quantity), 0) FROM sold WHERE month = m.month)::BIGINT AS units,
       spent / (SELECT nullif(spent, 0) FROM monthly WHERE month = m.month - INTERVAL 1 MONTH) AS mom_ratio,
       spent / (SELECT nullif(spent, 0) FROM monthly WHERE month = m.month - INTERVAL 12 MONTH) AS yoy_ratio,
       (SELECT sum(spent) FROM monthly WHERE month <= m.month AND year(month) = year(m.month))::DOUBLE AS ytd_revenue
FROM monthly AS m
