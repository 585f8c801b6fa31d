-- The records of all delivered files, numbered so that their cells can be told apart and put together again.
SELECT row_number() OVER (ORDER BY r) AS record_no, r.*, delivered_at
FROM (
    SELECT 'crm_accounts' AS table_name, * FROM account_exports
    UNION ALL BY NAME SELECT 'crm_contracts' AS table_name, * FROM contract_exports
    UNION ALL BY NAME SELECT 'user_activity_events' AS table_name, * FROM event_exports
    UNION ALL BY NAME SELECT 'support_tickets' AS table_name, * FROM ticket_exports
) r
JOIN export_files USING (file_id, table_name)
