-- uses: completed_orders, identified_items
SELECT order_id,
       count(*) AS items_count,
       coalesce(sum(quantity), 0)::BIGINT AS total_quantity,
       coalesce(sum(net), 0)::DOUBLE AS calculated_order_value,
       coalesce(avg(discount), 0) AS avg_discount_rate
FROM completed_orders LEFT JOIN identified_items USING (order_id)
GROUP BY ALL
