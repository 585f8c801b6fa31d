SELECT 'crm_accounts' AS table_name, account_id AS record_key FROM crm_accounts WHERE account_id IS NOT NULL
UNION ALL
SELECT 'crm_contracts', contract_id FROM crm_contracts
WHERE contract_id IS NOT NULL AND start_date IS NOT NULL AND end_date IS NOT NULL
UNION ALL
SELECT 'user_activity_events', event_id FROM user_activity_events
WHERE event_id IS NOT NULL AND org_id IS NOT NULL AND event_date IS NOT NULL
UNION ALL
SELECT 'support_tickets', ticket_id FROM support_tickets WHERE ticket_id IS NOT NULL
