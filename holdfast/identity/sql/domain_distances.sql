-- The least number of links between every two connected domains, and 0 from each domain to itself.
WITH RECURSIVE uses AS (
    SELECT DISTINCT source, org_id, email_domain FROM domain_uses
), links AS (
    SELECT DISTINCT a.email_domain AS one, b.email_domain AS other FROM uses a JOIN uses b USING (source, org_id)
), walks(origin, hops, ring, visited) AS (
    SELECT email_domain, 0, [email_domain], [email_domain]
    FROM (SELECT email_domain FROM uses UNION SELECT email_domain FROM known_domains)
    UNION ALL
    SELECT origin, hops + 1, list(DISTINCT other), visited || list(DISTINCT other)
    FROM (SELECT origin, hops, visited, unnest(ring) AS one FROM walks) JOIN links USING (one)
    WHERE NOT list_contains(visited, other)
    GROUP BY origin, hops, visited
)
SELECT origin, unnest(ring) AS email_domain, hops FROM walks
