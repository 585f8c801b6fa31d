SELECT scope, cs_owner, count(account_id) AS accounts, count(high) AS n_alto, count(medium) AS n_medio,
       count(low) AS n_baixo, ifnull(sum(coalesce(high, medium) * mrr), 0)::DECIMAL(20, 2) AS mrr_risco
FROM report_members
GROUP BY scope, cs_owner
