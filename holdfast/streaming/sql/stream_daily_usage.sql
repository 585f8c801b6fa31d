SELECT account_id, event_date, count(*) AS events, count(DISTINCT user_id) AS users,
       count(*) FILTER (event_type = 'error') AS error_events, ifnull(sum(duration_sec), 0)::BIGINT AS duration_sec
FROM silver_events
GROUP BY account_id, event_date
