-- uses: completed_orders
SELECT *,
       (total_amount < 0) IS TRUE AS is_negative_amount,
       'successful' AS order_category,
       year(order_date)::INT AS order_year,
       month(order_date)::INT AS order_month,
       day(order_date)::INT AS order_day
FROM completed_orders
