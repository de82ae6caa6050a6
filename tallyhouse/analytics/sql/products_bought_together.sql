-- uses: basket_products
WITH counted AS (SELECT *, count(*) OVER (PARTITION BY product_id) AS holders FROM basket_products)
SELECT a.product_id AS product_a,
       b.product_id AS product_b,
       count(*) AS baskets,
       count(*) / a.holders AS confidence_a_to_b,
       count(*) / b.holders AS confidence_b_to_a,
       count(*) * (SELECT count(DISTINCT order_id) FROM counted) / (a.holders * b.holders) AS lift
FROM counted AS a JOIN counted AS b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.holders, b.holders
HAVING count(*) >= 3
