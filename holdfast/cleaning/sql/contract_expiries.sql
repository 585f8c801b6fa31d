SELECT contract_id, end_date, (end_date - DATE '2024-03-31')::INTEGER AS days_until_expiry FROM crm_contracts
