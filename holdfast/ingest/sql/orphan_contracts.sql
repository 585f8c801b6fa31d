SELECT file_id, record_key AS contract_id, value AS account_id
FROM record_values c
WHERE table_name = 'crm_contracts' AND column_name = 'account_id' AND value IS NOT NULL
    AND value NOT IN (SELECT account_id FROM crm_accounts)
    AND NOT EXISTS (
        FROM record_values a
        WHERE a.table_name = 'crm_accounts' AND a.record_key = c.value AND a.delivered_at <= c.delivered_at
            AND a.file_id NOT IN (SELECT file_id FROM record_faults UNION SELECT file_id FROM unknown_headers)
    )
