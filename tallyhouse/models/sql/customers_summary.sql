-- uses: stg_customers
WITH spelled AS (
    -- Every word and every separator is a piece of its own.
    SELECT *, regexp_extract_all(full_name, '[^\s\v\x85\pZ!-&(-/:-<>-@\[-_{-~]+|(?s:.)') AS pieces FROM stg_customers
)
SELECT customer_id,
       array_to_string([upper(piece[1]) || lower(piece[2:]) FOR piece IN pieces], '') AS full_name,
       email,
       regexp_extract(email, '@([^@]*)', 1) AS email_domain,
       coalesce(MAP {'male': 'Male', 'm': 'Male', 'female': 'Female', 'f': 'Female'}[lower(gender)], 'Other')
           AS gender_cleaned,
       date_of_birth,
       floor((DATE '2025-07-01' - date_of_birth) / 365)::INT AS age,
       registration_date,
       days_since_registration AS customer_lifetime_days,
       country,
       city
FROM spelled
