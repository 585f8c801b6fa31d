SELECT
    contract_id,
    account_id,
    (SELECT as_label FROM text_forms WHERE raw = c.plan) AS plan,
    start_date,
    end_date,
    arr,
    (SELECT as_label FROM text_forms WHERE raw = c.renewal_status) AS renewal_status,
    (SELECT as_label FROM text_forms WHERE raw = c.payment_status) AS payment_status,
    auto_renew,
    (SELECT as_name FROM text_forms WHERE raw = c.contract_owner) AS contract_owner,
    (end_date - DATE '2024-03-31')::INTEGER AS days_until_expiry,
    ingested_at
FROM possible_contracts c
