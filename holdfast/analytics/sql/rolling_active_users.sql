SELECT
    d.account_id, d.event_date, d.events,
    count(DISTINCT if(e.event_date = d.event_date, user_id, NULL)) AS users_1d,
    count(DISTINCT if(e.event_date >= d.event_date - 6, user_id, NULL)) AS users_7d,
    count(DISTINCT user_id) AS users_30d
FROM stream_daily_usage d
JOIN silver_events e ON e.account_id = d.account_id AND e.event_date BETWEEN d.event_date - 30 AND d.event_date
GROUP BY d.account_id, d.event_date, d.events
