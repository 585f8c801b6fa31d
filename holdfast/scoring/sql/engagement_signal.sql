-- Here and elsewhere, "n * 20 // d * 0.05" cuts n / d to twentieths, which then cast exactly to one decimal.
SELECT
    account_id,
    recent AS events_last_30d,
    earlier AS events_prev_30d,
    users AS active_users_30d,
    coalesce((recent - earlier) * 2000 // nullif(earlier, 0) * 0.05, if(recent > 0, 0, -100))::DECIMAL(18, 1)
        AS engagement_change_pct,
    CASE WHEN recent = 0 THEN 30 WHEN recent < 0.5 * earlier THEN 25 WHEN recent < 0.75 * earlier THEN 15 ELSE 0 END
        AS sinal_engajamento
FROM (
    SELECT
        account_id,
        count_if(age <= 30)::BIGINT AS recent,
        count_if(age BETWEEN 31 AND 60)::BIGINT AS earlier,
        count(DISTINCT if(age <= 30, user_id, NULL)) AS users
    FROM (SELECT *, DATE '2024-03-31' - event_date AS age FROM silver_events)
    GROUP BY account_id
)
