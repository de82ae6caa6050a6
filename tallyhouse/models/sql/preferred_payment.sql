-- uses: completed_orders
SELECT customer_id, first(payment_method ORDER BY uses DESC, payment_method) AS preferred_payment_method
FROM (SELECT customer_id, payment_method, count(*) AS uses FROM completed_orders GROUP BY ALL)
WHERE customer_id IS NOT NULL AND payment_method IS NOT NULL
GROUP BY ALL
