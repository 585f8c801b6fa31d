SELECT
    cs_owner,
    count(*) AS total_carteira,
    count(high) AS contas_alto,
    count(medium) AS contas_medio,
    count(low) AS contas_baixo,
    sum(high * mrr)::DECIMAL(20, 2) AS mrr_em_risco,
    (count(high) * 2000 // count(*) * 0.05)::DECIMAL(18, 1) AS pct_carteira_em_risco
FROM level_flags
GROUP BY cs_owner
