-- uses: completed_orders, identified_items
SELECT product_id, product_name, category, brand, sold.* EXCLUDE (sold_id)
FROM (
    SELECT product_id AS sold_id,
           sum(quantity)::BIGINT AS total_units_sold,
           sum(gross)::DOUBLE AS gross_revenue,
           sum(gross - discount)::DOUBLE AS net_revenue,
           sum(discount)::DOUBLE AS total_discount_given,
           count(DISTINCT order_id) AS total_orders_containing_product,
           sum(gross) / sum(quantity) AS average_unit_price,
           if(sum(gross) > 0, sum(discount) / sum(gross), 0) AS average_discount_rate_on_product
    FROM identified_items JOIN completed_orders USING (order_id)
    GROUP BY product_id
    HAVING sum(quantity) > 0
) AS sold
LEFT JOIN shop_products ON product_id = sold_id
