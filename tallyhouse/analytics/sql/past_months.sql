-- Every month from the first purchase through June 2025.
-- uses: purchases
SELECT unnest(generate_series(min(month), DATE '2025-06-01', INTERVAL 1 MONTH))::DATE AS month FROM purchases
