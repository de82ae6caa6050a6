-- uses: purchases, past_months
WITH standing AS (
    SELECT m.month, list(DISTINCT datediff('month', p.month, m.month)) AS active_months_ago
    FROM past_months AS m JOIN purchases AS p ON p.month <= m.month
    GROUP BY m.month, p.customer_id
),
counted AS (
    SELECT month,
           count(*) FILTER (list_min(active_months_ago) <= 2) AS customer_base,
           count(*) FILTER (list_max(active_months_ago) = 0) AS new_customers,
           count(*) FILTER (0 IN active_months_ago AND list_max(active_months_ago) > 3
                            AND NOT list_has_any(active_months_ago, [1, 2, 3])) AS reactivated_customers,
           count(*) FILTER (list_min(active_months_ago) = 3) AS churned_customers
    FROM standing
    GROUP BY month
)
SELECT *, churned_customers / nullif(lag(customer_base) OVER (ORDER BY month), 0) AS churn_rate FROM counted
