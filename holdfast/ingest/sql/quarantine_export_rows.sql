SELECT * FROM record_faults
UNION ALL SELECT file_id, 'crm_contracts', contract_id, 'unknown_account', 'account_id' FROM orphan_contracts
