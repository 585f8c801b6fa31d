WITH weeks AS (
    SELECT unnest(generate_series(date_trunc('week', min(event_date)), DATE '2024-03-25', INTERVAL 7 DAY))::DATE
        AS week_start
    FROM silver_events
)
SELECT *, ((8 * events - baseline_events) * 2000 // baseline_events * 0.05)::DECIMAL(18, 1) AS change_pct
FROM (
    SELECT account_id, week_start, count_if(event_date >= week_start)::BIGINT AS events,
           count_if(event_date < week_start)::BIGINT AS baseline_events
    FROM weeks JOIN silver_events ON event_date BETWEEN week_start - 56 AND week_start + 6
    GROUP BY account_id, week_start
)
WHERE baseline_events >= 24 AND events < baseline_events / 16
