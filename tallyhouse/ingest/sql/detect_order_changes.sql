WITH daily AS (
    SELECT DISTINCT ON (order_id, landing_day) (landed_at AT TIME ZONE 'UTC')::DATE AS landing_day,
           * EXCLUDE (landing_id, landed_at)
    FROM orders_raw
    WHERE order_id IS NOT NULL
    ORDER BY landed_at DESC, landing_id DESC
),
compared AS (
    SELECT d.* EXCLUDE (day_before),
           count(p.order_id) > 0 AS is_known,
           concat_ws(',',
               max(if(d.customer_id IS DISTINCT FROM p.customer_id, 'customer_id', NULL)),
               max(if(d.order_date IS DISTINCT FROM p.order_date, 'order_date', NULL)),
               max(if(d.shipping_address IS DISTINCT FROM p.shipping_address, 'shipping_address', NULL)),
               max(if(d.order_status IS DISTINCT FROM p.order_status, 'order_status', NULL)),
               max(if(d.payment_method IS DISTINCT FROM p.payment_method, 'payment_method', NULL)),
               max(if(d.total_amount IS DISTINCT FROM p.total_amount, 'total_amount', NULL))) AS differing
    FROM (SELECT *, lag(landing_day) OVER (PARTITION BY order_id ORDER BY landing_day) AS day_before FROM daily) AS d
    LEFT JOIN (FROM daily UNION ALL BY NAME FROM shop_orders) AS p
           ON p.order_id = d.order_id AND p.landing_day IS NOT DISTINCT FROM d.day_before
    GROUP BY ALL
)
SELECT * EXCLUDE (is_known, differing),
       if(is_known, 'update', 'insert') AS change_type,
       if(is_known, differing, NULL) AS changed_columns
FROM compared
WHERE NOT is_known OR differing <> ''
