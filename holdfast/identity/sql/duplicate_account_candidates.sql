WITH trigrams AS (
    SELECT *, count(*) OVER (PARTITION BY account_id) AS size
    FROM (
        SELECT DISTINCT account_id, email_domain, unnest([name[i:i + 2] FOR i IN range(1, length(name) - 1)]) AS trigram
        FROM (SELECT *, lower(company_name) AS name FROM silver_accounts)
    )
)
SELECT a.account_id AS account_a, b.account_id AS account_b, count(*) / (a.size + b.size - count(*)) AS similarity,
       (a.email_domain = b.email_domain) IS TRUE AS same_domain
FROM trigrams a JOIN trigrams b ON a.trigram = b.trigram AND a.account_id < b.account_id
GROUP BY account_a, account_b, a.size, b.size, same_domain
HAVING similarity >= 0.8
