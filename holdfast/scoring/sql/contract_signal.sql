SELECT *, if(has_overdue, 15, 0) + if(contract_expiring_soon, 10, 0) + if(has_not_renewed, 10, 0) AS sinal_contrato
FROM (
    SELECT DISTINCT
        account_id,
        account_id IN (SELECT account_id FROM silver_contracts WHERE payment_status = 'Overdue') AS has_overdue,
        account_id IN (
            SELECT account_id
            FROM silver_contracts WHERE days_until_expiry BETWEEN 0 AND 30 AND renewal_status <> 'Renewed'
        ) AS contract_expiring_soon,
        account_id IN (SELECT account_id FROM silver_contracts WHERE renewal_status = 'Not Renewed') AS has_not_renewed
    FROM silver_contracts
)
