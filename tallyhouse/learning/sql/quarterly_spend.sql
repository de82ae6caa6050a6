-- What earlier buyers spent in the quarter before the held-out one, and in that one.
-- uses: purchases
WITH dated AS (
    SELECT *, order_date - DATE '2025-04-02' AS day FROM purchases WHERE total_amount BETWEEN 0.01 AND 1000000
)
SELECT customer_id,
       coalesce(sum(total_amount) FILTER (day BETWEEN -90 AND -1), 0)::DOUBLE AS previous_spend,
       coalesce(sum(total_amount) FILTER (day BETWEEN 0 AND 89), 0)::DOUBLE AS actual_spend
FROM dated
GROUP BY customer_id
HAVING min(day) < 0
