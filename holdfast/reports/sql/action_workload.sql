SELECT cs_owner, action_text, count(*) AS accounts, count(high) AS n_alto,
       ifnull(sum(mrr), 0)::DECIMAL(20, 2) AS mrr_total, min(risk_rank) AS best_rank
FROM level_flags
NATURAL JOIN (SELECT account_id, unnest(string_split(actions, chr(10))) AS action_text FROM owner_report)
GROUP BY cs_owner, action_text
