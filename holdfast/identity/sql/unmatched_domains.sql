SELECT email_domain, count(*) FILTER (source = 'events') AS events, count(*) FILTER (source = 'tickets') AS tickets,
       min(seen_on) AS first_seen, max(seen_on) AS last_seen
FROM domain_uses ANTI JOIN silver_accounts USING (email_domain)
GROUP BY email_domain
