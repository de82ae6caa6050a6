-- uses: dq_rule_results
SELECT model,
       count(*) AS rules,
       count(*) FILTER (failures > 0 AND severity = 'error') AS failed_rules,
       count(*) FILTER (failures > 0 AND severity = 'warn') AS warned_rules,
       sum(failures)::BIGINT AS failures,
       failed_rules = 0 AS passed
FROM dq_rule_results
GROUP BY model
