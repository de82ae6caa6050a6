-- uses: identified_items
SELECT * EXCLUDE (gross, net),
       gross::DOUBLE AS gross_amount,
       (gross - net)::DOUBLE AS discount_amount,
       net::DOUBLE AS net_amount,
       (quantity <= 0) IS TRUE AS has_invalid_quantity,
       (unit_price <= 0) IS TRUE AS has_invalid_price
FROM identified_items
