-- Customers with an id and a believable registration, without copies.
SELECT DISTINCT * EXCLUDE (batch_id)
FROM shop_customers
WHERE registration_date > DATE '1995-01-01' AND customer_id IS NOT NULL
