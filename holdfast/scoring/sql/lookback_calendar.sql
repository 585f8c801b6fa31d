SELECT
    event_date,
    count(*) AS events,
    event_date >= DATE '2024-03-01' AS within_30d,
    event_date >= DATE '2024-01-31' AS within_60d,
    event_date >= DATE '2024-01-01' AS within_90d
FROM silver_events
GROUP BY event_date
