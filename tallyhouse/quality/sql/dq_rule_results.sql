-- The results of all hundred rules.
-- uses: dq_staging_report, dq_customer_metrics_report, dq_customer_marts_report
-- uses: dq_period_marts_report, dq_breakdown_marts_report
FROM dq_staging_report
UNION ALL FROM dq_customer_metrics_report
UNION ALL FROM dq_customer_marts_report
UNION ALL FROM dq_period_marts_report
UNION ALL FROM dq_breakdown_marts_report
