-- uses: purchases
SELECT * REPLACE (monetary::DOUBLE AS monetary),
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
       (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INT AS f_score,
       (1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER ())::INT AS m_score
FROM (
    SELECT customer_id,
           (DATE '2025-07-01' - max(order_date))::INT AS recency_days,
           count(*) AS frequency,
           coalesce(sum(total_amount), 0) AS monetary
    FROM purchases
    WHERE order_date < DATE '2025-07-01'
    GROUP BY ALL
)
