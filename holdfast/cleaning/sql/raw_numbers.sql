-- Every distinct value of the raw columns that have a range rule, with its number of rows.
SELECT table_name, column_name, raw, count(*) AS row_count
FROM (
    SELECT 'crm_accounts', 'health_score', health_score FROM crm_accounts
    UNION ALL SELECT 'crm_accounts', 'nps_score', nps_score FROM crm_accounts
    UNION ALL SELECT 'user_activity_events', 'duration_sec', duration_sec FROM user_activity_events
    UNION ALL SELECT 'support_tickets', 'resolution_days', resolution_days FROM support_tickets
    UNION ALL SELECT 'support_tickets', 'satisfaction', satisfaction FROM support_tickets
) numbers(table_name, column_name, raw)
GROUP BY ALL
