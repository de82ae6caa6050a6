-- uses: node_outcomes
SELECT model_name,
       date_trunc('month', last_logged AT TIME ZONE 'UTC')::DATE AS month,
       count(*) AS runs,
       count(*) FILTER (class = 1) AS failed,
       count(*) FILTER (class = 2) AS warned,
       count(*) FILTER (class = 3) AS succeeded,
       count(*) FILTER (class = 4) AS skipped,
       count(*) FILTER (class = 5) AS other,
       avg((class = 1)::INT) FILTER (class <= 3) AS failure_rate
FROM node_outcomes
GROUP BY model_name, month
