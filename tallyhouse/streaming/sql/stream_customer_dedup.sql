SELECT DISTINCT * EXCLUDE (landing_id, landed_at)
FROM customers_raw
WHERE registration_date > DATE '1995-01-01' AND customer_id IS NOT NULL
