WITH RECURSIVE links(one, other) AS (
    SELECT account_a, account_b FROM duplicate_account_candidates
    UNION ALL SELECT account_b, account_a FROM duplicate_account_candidates
), reached(account_id, one) AS (
    SELECT one, one FROM links
    UNION SELECT account_id, other FROM reached JOIN links USING (one)
)
SELECT account_id, min(one) AS keep_account_id, count(*) AS accounts FROM reached GROUP BY account_id
