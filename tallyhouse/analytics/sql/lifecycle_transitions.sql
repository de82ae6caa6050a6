-- uses: purchases, past_months
WITH month_ends AS (
    SELECT m.month, customer_id, last_day(m.month) - max(order_date) AS idle,
           ['Active', 'At_Risk', 'Inactive', 'Lost'][1 + (idle > 30)::INT + (idle > 90)::INT + (idle > 365)::INT]
               AS to_stage
    FROM past_months AS m JOIN purchases AS p ON p.month <= m.month
    GROUP BY m.month, customer_id
),
moves AS (
    SELECT month, lag(to_stage, 1, 'Never_Purchased') OVER (PARTITION BY customer_id ORDER BY month) AS from_stage,
           to_stage
    FROM month_ends
)
SELECT *, count(*) AS customers, count(*) / sum(count(*)) OVER (PARTITION BY month, from_stage) AS share
FROM moves
GROUP BY month, from_stage, to_stage
