SELECT *, (status IN ('Active', 'At Risk') AND account_id <> credited_account_id AND domain_events > 0) IS TRUE
    AS starved
FROM (
    SELECT
        a.account_id, email_domain, status, accounts AS domain_accounts, d.account_id AS credited_account_id,
        (SELECT count(*) FROM silver_events WHERE account_id = d.account_id) AS domain_events,
        (SELECT count(*) FROM silver_tickets WHERE account_id = d.account_id) AS domain_tickets
    FROM silver_accounts a JOIN known_domains d USING (email_domain)
    WHERE accounts > 1
)
