-- The list of written reports, without their locations.
SELECT scope, cs_owner, report_name, count(account_id) AS row_count, min(risk_rank) AS best_rank,
       max(risk_rank) AS worst_rank, count(high) AS n_alto
FROM report_members
GROUP BY scope, cs_owner, report_name
