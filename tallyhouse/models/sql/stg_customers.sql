-- uses: distinct_customers
SELECT *,
       first_name || ' ' || last_name AS full_name,
       lower(email) AS email_clean,
       coalesce(length(email) > 0, false) AS has_valid_email,
       date_of_birth IS NOT NULL AS has_birth_date,
       (2025 - year(date_of_birth))::INT AS age,
       (DATE '2025-07-01' - registration_date)::INT AS days_since_registration
FROM distinct_customers
