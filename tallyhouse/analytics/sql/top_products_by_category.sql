-- uses: sold_items
SELECT date_trunc('month', order_date)::DATE AS month,
       category,
       row_number() OVER (PARTITION BY month, category ORDER BY sum(net) DESC, product_id)::INT AS position,
       product_id,
       sum(net)::DOUBLE AS net_revenue,
       sum(quantity)::BIGINT AS units
FROM sold_items
LEFT JOIN (SELECT product_id, min(category) AS category FROM shop_products GROUP BY ALL) USING (product_id)
WHERE order_date IS NOT NULL AND product_id IS NOT NULL AND net IS NOT NULL
GROUP BY month, category, product_id
QUALIFY position <= 5
