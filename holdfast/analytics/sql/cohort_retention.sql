WITH users AS (
    SELECT account_id, user_id, date_trunc('week', min(event_date))::DATE AS cohort_week
    FROM silver_events
    WHERE user_id IS NOT NULL
    GROUP BY account_id, user_id
)
SELECT
    cohort_week,
    ((event_date - cohort_week) // 7)::INTEGER AS week_no,
    cohort_users,
    count(DISTINCT (account_id, user_id)) AS active_users,
    (count(DISTINCT (account_id, user_id)) * 2000 // cohort_users * 0.05)::DECIMAL(18, 1) AS retained_pct
FROM silver_events
JOIN users USING (account_id, user_id)
JOIN (SELECT cohort_week, count(*) AS cohort_users FROM users GROUP BY cohort_week) USING (cohort_week)
GROUP BY cohort_week, week_no, cohort_users
