-- The buyers before the held-out quarter, and whether they placed no order in it.
-- uses: purchases
SELECT customer_id, NOT bool_or(order_date BETWEEN '2025-04-02' AND '2025-06-30') AS churned
FROM purchases
GROUP BY customer_id
HAVING min(order_date) < '2025-04-02'
