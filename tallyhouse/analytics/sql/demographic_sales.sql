-- uses: customers_summary, completed_orders
WITH members AS (
    SELECT DISTINCT customer_id, coalesce(low || '-' || high, 'unknown') AS age_band, gender_cleaned
    FROM customers_summary
    LEFT JOIN (VALUES (18, 29), (30, 44), (45, 59), (60, 100)) AS bands (low, high) ON age BETWEEN low AND high
)
SELECT age_band,
       gender_cleaned,
       count(DISTINCT customer_id) AS customers,
       count(DISTINCT customer_id) FILTER (order_id IS NOT NULL) AS buyers,
       count(order_id) AS total_orders,
       coalesce(sum(total_amount), 0)::DOUBLE AS total_spent,
       buyers / customers AS buyer_rate
FROM members LEFT JOIN completed_orders USING (customer_id)
GROUP BY age_band, gender_cleaned
