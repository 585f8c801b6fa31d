SELECT origin AS email_domain, min(d.email_domain) AS cluster_id, count(*) AS cluster_domains,
       ifnull(sum(accounts), 0)::BIGINT AS cluster_accounts
FROM domain_distances d LEFT JOIN known_domains USING (email_domain)
GROUP BY origin
