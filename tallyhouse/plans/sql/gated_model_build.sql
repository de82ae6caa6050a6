-- With the rules of three staging models as warnings, only these dependencies can pass a failure on.
-- uses: build_all_models, dq_rule_results
WITH upstream (model, ancestor) AS (
    VALUES ('products_performance', 'stg_products'),
           ('customer_metrics', 'int_customer_order_summary'),
           ('customer_retention_churn', 'int_customer_order_summary'),
           ('customer_retention_churn', 'customer_metrics')
),
judged AS (
    SELECT model,
           count(*) FILTER (NOT passed) AS broken,
           bool_or(NOT passed AND severity = 'error')
               AND model NOT IN ('stg_customers', 'stg_orders', 'stg_order_items') AS fails
    FROM dq_rule_results
    GROUP BY model
),
gated AS (
    SELECT *,
           model IN (SELECT u.model FROM upstream AS u JOIN judged AS j ON j.model = ancestor WHERE j.fails) AS skipped
    FROM judged JOIN build_all_models USING (model)
)
SELECT model,
       CASE WHEN skipped THEN 'skipped' WHEN fails THEN 'failed' WHEN broken > 0 THEN 'warned' ELSE 'passed' END
           AS status,
       if(skipped, NULL, broken) AS broken_rules,
       if(skipped, NULL, row_count) AS row_count,
       NOT (skipped OR fails) AS published
FROM gated
