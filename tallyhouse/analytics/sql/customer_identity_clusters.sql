WITH RECURSIVE people AS (
    SELECT customer_id, date_of_birth, lower(trim(COLUMNS(['email', 'first_name', 'last_name']), ' '))
    FROM shop_customers
    WHERE customer_id IS NOT NULL
),
links AS (
    SELECT a.customer_id AS here, b.customer_id AS there
    FROM people AS a JOIN people AS b USING (email)
    WHERE contains(email, '@') AND email <> 'none@shop.example'
    UNION
    SELECT a.customer_id, b.customer_id
    FROM people AS a JOIN people AS b USING (first_name, last_name, date_of_birth)
    WHERE first_name <> '' AND last_name <> ''
),
reached (customer_id, other_id) AS (
    SELECT customer_id, customer_id FROM people
    UNION
    SELECT customer_id, there FROM reached JOIN links ON here = other_id
)
SELECT customer_id, min(other_id) AS person_id, count(*) AS cluster_size FROM reached GROUP BY ALL
