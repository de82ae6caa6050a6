-- uses: distinct_customers
SELECT *,
       concat_ws(',',
           if(count(*) OVER (PARTITION BY customer_id) > 1, 'customer_id_unique', NULL),
           if(email IS NULL, 'email_not_null', NULL),
           if(email NOT SIMILAR TO '[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}', 'email_regex', NULL))
               AS broken_rules
FROM distinct_customers
QUALIFY broken_rules <> ''
