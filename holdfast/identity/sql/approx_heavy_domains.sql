SELECT email_domain, count(*) AS events_estimate, ifnull(any_value(accounts), 0) AS accounts
FROM domain_uses LEFT JOIN known_domains USING (email_domain)
WHERE source = 'events'
GROUP BY email_domain
HAVING 500 * count(*) >= (SELECT count(*) FROM domain_uses WHERE source = 'events')
