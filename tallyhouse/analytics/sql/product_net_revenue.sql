-- uses: sold_items
SELECT product_id,
       count(*) AS item_rows,
       count(*) - count(net) AS incomplete_rows,
       coalesce(sum(quantity) FILTER (net IS NOT NULL), 0)::BIGINT AS units,
       coalesce(sum(gross) FILTER (net IS NOT NULL), 0)::DOUBLE AS gross_revenue,
       coalesce(sum(gross - net), 0)::DOUBLE AS discount_amount,
       coalesce(sum(net), 0)::DOUBLE AS net_revenue,
       if(gross_revenue > 0, discount_amount / gross_revenue, 0) AS discount_rate
FROM sold_items
GROUP BY product_id
