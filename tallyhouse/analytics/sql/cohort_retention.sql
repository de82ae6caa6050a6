-- uses: purchases
WITH members AS (SELECT customer_id, min(month) AS cohort_month FROM purchases GROUP BY ALL),
cells AS (
    SELECT cohort_month,
           datediff('month', cohort_month, month)::INT AS month_offset,
           count(DISTINCT customer_id) AS active_customers,
           coalesce(sum(total_amount), 0) AS spent
    FROM purchases JOIN members USING (customer_id)
    GROUP BY ALL
)
SELECT * EXCLUDE (spent),
       active_customers / cohort_size AS retention_rate,
       spent::DOUBLE AS revenue,
       sum(spent) OVER (PARTITION BY cohort_month ORDER BY month_offset) / cohort_size
           AS cumulative_revenue_per_customer
FROM cells JOIN (SELECT cohort_month, count(*) AS cohort_size FROM members GROUP BY ALL) USING (cohort_month)
