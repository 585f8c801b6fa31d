SELECT account_id, count(*) AS events, count(uncovered) AS uncovered_events,
       count(DISTINCT uncovered) AS uncovered_days,
       min(uncovered) AS first_uncovered, max(uncovered) AS last_uncovered
FROM (
    SELECT account_id, if(
        EXISTS (FROM silver_contracts WHERE account_id = e.account_id AND event_date BETWEEN start_date AND end_date),
        NULL, event_date) AS uncovered
    FROM silver_events e
)
GROUP BY account_id
HAVING uncovered_events > 0
