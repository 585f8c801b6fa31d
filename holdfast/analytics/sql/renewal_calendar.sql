SELECT
    date_trunc('month', end_date)::DATE AS expiry_month,
    risk_level,
    count(*) AS contracts,
    count(DISTINCT account_id) AS accounts,
    ifnull(sum(arr), 0)::DECIMAL(20, 2) AS arr_total,
    ifnull(sum(if(renewal_status <> 'Renewed', arr, NULL)), 0)::DECIMAL(20, 2) AS arr_open,
    ifnull(sum(if(payment_status = 'Overdue', arr, NULL)), 0)::DECIMAL(20, 2) AS arr_overdue
FROM silver_contracts JOIN risk_levels USING (account_id)
WHERE days_until_expiry BETWEEN 0 AND 365
GROUP BY expiry_month, risk_level
