SELECT table_name, outcome, count(*) AS row_count
FROM (
    SELECT 'crm_accounts', if(contains(billing_email, '@'), 'kept', 'bad_email') FROM crm_accounts
    UNION ALL
    SELECT 'crm_contracts', CASE
        WHEN start_date IS NULL OR end_date IS NULL THEN 'no_date'
        WHEN end_date <= start_date THEN 'bad_period'
        ELSE 'kept' END
    FROM crm_contracts
    UNION ALL
    SELECT 'user_activity_events', CASE
        WHEN NOT contains(admin_email, '@') THEN 'bad_email'
        WHEN event_date IS NULL THEN 'no_date'
        WHEN event_date > DATE '2024-03-31' THEN 'future_date'
        WHEN admin_email NOT IN (SELECT address FROM address_accounts) THEN 'no_account'
        WHEN event_id NOT IN (SELECT event_id FROM silver_events) THEN 'retry'
        ELSE 'kept' END
    FROM user_activity_events
    UNION ALL
    SELECT 'support_tickets', CASE
        WHEN NOT contains(requester_email, '@') THEN 'bad_email'
        WHEN requester_email NOT IN (SELECT address FROM address_accounts) THEN 'no_account'
        ELSE 'kept' END
    FROM support_tickets
) outcomes(table_name, outcome)
GROUP BY table_name, outcome
