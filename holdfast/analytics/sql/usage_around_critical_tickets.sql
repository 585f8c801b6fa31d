SELECT
    ticket_id, account_id, created_date,
    ifnull(sum(events) FILTER (created_date - event_date BETWEEN 1 AND 14), 0)::BIGINT AS events_before,
    ifnull(sum(events) FILTER (event_date - created_date BETWEEN 1 AND 14), 0)::BIGINT AS events_after,
    max(event_date) FILTER (event_date < created_date) AS last_active_date
FROM silver_tickets LEFT JOIN stream_daily_usage USING (account_id)
WHERE priority IN ('Critical', 'High') AND created_date <= DATE '2024-03-17'
GROUP BY ticket_id, account_id, created_date
