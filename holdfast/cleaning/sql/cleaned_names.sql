SELECT r.*, as_name AS result
FROM raw_texts r LEFT JOIN text_forms USING (raw)
WHERE column_name IN ('company_name', 'cs_owner', 'contract_owner', 'subject', 'assigned_agent')
