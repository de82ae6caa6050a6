-- uses: basket_products
WITH RECURSIVE overall AS (SELECT count(DISTINCT order_id) AS all_baskets FROM basket_products),
held (order_id, ids) AS (
    SELECT order_id, [product_id] FROM basket_products
    UNION ALL
    SELECT order_id, list_append(ids, product_id)
    FROM held JOIN basket_products USING (order_id), overall
    WHERE product_id > ids[-1] AND len(ids) < 4
    QUALIFY count(*) OVER (PARTITION BY ids, product_id) >= greatest(10, all_baskets / 1000000)
)
SELECT array_to_string(ids, ',') AS product_ids, len(ids)::INT AS set_size, count(*) AS baskets,
       count(*) / all_baskets AS support
FROM held, overall
WHERE len(ids) > 1
GROUP BY ids, all_baskets
