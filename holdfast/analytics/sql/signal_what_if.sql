SELECT signal_name, factor, old_level, risk_level AS new_level, count(*) AS accounts,
       ifnull(sum(mrr), 0)::DECIMAL(20, 2) AS mrr_total
FROM (
    SELECT *, unnest([0, 2]) AS factor
    FROM (SELECT risk_level AS old_level, mrr, points, COLUMNS('sinal_.*') FROM gold_scores NATURAL JOIN capped_scores)
    UNPIVOT (own_points FOR signal_name IN (sinal_engajamento, sinal_suporte, sinal_contrato, sinal_crm))
)
JOIN level_ranges ON least(points - own_points + factor * own_points, 100) BETWEEN lowest AND highest
GROUP BY signal_name, factor, old_level, new_level
