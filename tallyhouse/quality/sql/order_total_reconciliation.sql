-- uses: completed_orders, identified_items
SELECT order_id,
       total_amount,
       count(order_item_id) AS item_rows,
       coalesce(sum(net), 0)::DOUBLE AS items_value,
       (total_amount - coalesce(sum(net), 0))::DOUBLE AS difference,
       CASE WHEN total_amount IS NULL THEN 'no_total'
            WHEN item_rows = 0 THEN 'no_items'
            WHEN count(net) < item_rows THEN 'incomplete_items'
            WHEN abs(total_amount - sum(net)) > 0.01 THEN 'mismatch' END AS finding
FROM (SELECT DISTINCT order_id, total_amount FROM completed_orders) LEFT JOIN identified_items USING (order_id)
GROUP BY order_id, total_amount
HAVING finding IS NOT NULL
