SELECT ticket_id, account_id, created_date, count(*) AS error_events, max(event_date) AS last_error_date
FROM silver_tickets JOIN silver_events USING (account_id)
WHERE event_type = 'error' AND created_date - event_date BETWEEN 0 AND 2
GROUP BY ticket_id, account_id, created_date
