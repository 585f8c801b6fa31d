-- Each raw address that leads to an account, with the lowest such account and how many there are.
SELECT raw AS address, min(account_id) AS account_id, count(*) AS accounts
FROM text_forms JOIN silver_accounts ON as_domain = email_domain
GROUP BY raw
