SELECT email_domain, account_id, hops, events, tickets
FROM unmatched_domains
LEFT JOIN (
    SELECT DISTINCT ON (origin) origin, account_id, hops
    FROM domain_distances JOIN known_domains USING (email_domain)
    ORDER BY hops, account_id
) ON origin = email_domain
