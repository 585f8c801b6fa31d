SELECT account_id, (COLUMNS('sinal_(.*)') * 2000 // nullif(points, 0) * 0.05)::DECIMAL(18, 1) AS 'pct_\1'
FROM account_signals NATURAL JOIN capped_scores
