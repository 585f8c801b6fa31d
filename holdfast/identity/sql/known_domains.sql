SELECT email_domain, min(account_id) AS account_id, count(*) AS accounts
FROM silver_accounts
WHERE email_domain IS NOT NULL
GROUP BY email_domain
