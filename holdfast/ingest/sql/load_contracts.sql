SELECT
    v['contract_id'] AS contract_id, v['account_id'] AS account_id, v['plan'] AS plan,
    v['start_date']::DATE AS start_date, v['end_date']::DATE AS end_date, v['arr']::DECIMAL(10, 2) AS arr,
    v['renewal_status'] AS renewal_status, v['payment_status'] AS payment_status,
    v['auto_renew']::BOOLEAN AS auto_renew, v['contract_owner'] AS contract_owner, ingested_at
FROM loaded_rows
WHERE table_name = 'crm_contracts'
