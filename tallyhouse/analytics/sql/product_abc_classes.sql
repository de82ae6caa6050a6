-- uses: sold_items
WITH ranked AS (
    SELECT *, row_number() OVER best AS position, sum(earned) OVER best AS so_far, sum(earned) OVER () AS everything
    FROM (SELECT product_id, sum(net) AS earned FROM sold_items WHERE product_id IS NOT NULL GROUP BY ALL)
    WHERE earned > 0
    WINDOW best AS (ORDER BY earned DESC, product_id)
)
SELECT product_id, earned::DOUBLE AS net_revenue, position, so_far / everything AS cumulative_share,
       if(so_far - earned < everything * 0.8, 'A', if(so_far - earned < everything * 0.95, 'B', 'C')) AS abc_class
FROM ranked
