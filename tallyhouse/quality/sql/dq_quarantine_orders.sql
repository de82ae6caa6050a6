-- uses: completed_orders, identified_items
WITH judged AS (
    SELECT order_id, count(*) AS order_rows,
           count(*) FILTER (total_amount NOT BETWEEN 0.01 AND 1000000) AS bad_order_rows
    FROM completed_orders
    GROUP BY ALL
)
SELECT judged.*,
       count(order_item_id) AS item_rows,
       count(order_item_id) FILTER ((quantity BETWEEN 0 AND 1000) IS NOT TRUE) AS bad_item_rows
FROM judged LEFT JOIN identified_items USING (order_id)
GROUP BY ALL
HAVING bad_order_rows + bad_item_rows > 0
