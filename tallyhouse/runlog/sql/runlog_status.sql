-- uses: node_outcomes
SELECT batch_id,
       max(last_logged) AS logged_at,
       count(*) AS nodes,
       count(*) FILTER (class = 1) AS failed,
       count(*) FILTER (class = 2) AS warned,
       count(*) FILTER (class = 3) AS succeeded,
       count(*) FILTER (class = 4) AS skipped,
       count(*) FILTER (class = 5) AS other,
       ['failed', 'warned', 'ok'][least(min(class), 3)] AS run_status
FROM node_outcomes
GROUP BY batch_id
