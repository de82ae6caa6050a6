WITH landed (feed, landed_at, key_value) AS (
    SELECT 'orders', landed_at, order_id FROM orders_raw
    UNION ALL SELECT 'order_items', landed_at, order_item_id FROM order_items_raw
    UNION ALL SELECT 'customers', landed_at, customer_id FROM customers_raw
    UNION ALL SELECT 'products', landed_at, product_id FROM products_raw
),
dated AS (SELECT *, (landed_at AT TIME ZONE 'UTC')::DATE AS landing_day FROM landed),
spans AS (SELECT feed, min(landing_day) AS opening, max(max(landing_day)) OVER () AS closing FROM dated GROUP BY feed),
calendar AS (SELECT feed, unnest(generate_series(opening, closing, INTERVAL 1 DAY))::DATE AS landing_day FROM spans),
days AS (
    SELECT feed, landing_day,
           count(landed_at) AS landed_rows,
           count(landed_at) - count(key_value) AS null_keys,
           avg(count(landed_at)) OVER week_before AS usual_rows
    FROM calendar LEFT JOIN dated USING (feed, landing_day)
    GROUP BY feed, landing_day
    WINDOW week_before AS (PARTITION BY feed ORDER BY landing_day ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
)
SELECT *,
       CASE WHEN landed_rows = 0 THEN 'silent'
            WHEN landed_rows * 2 < usual_rows THEN 'low'
            WHEN landed_rows > usual_rows * 2 THEN 'high'
            ELSE 'ok'
       END AS verdict
FROM days
