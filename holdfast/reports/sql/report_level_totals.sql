SELECT
    scope, cs_owner, box AS risk_level, count(*) FILTER (m.risk_level = box) AS accounts,
    ifnull(sum(mrr) FILTER (m.risk_level = box), 0)::DECIMAL(20, 2) AS mrr_total,
    'R$ ' || replace(format('{:,}', trunc(mrr_total)::BIGINT), ',', '.') AS mrr_text
FROM (SELECT *, unnest(['Alto', 'Medio', 'Baixo']) AS box FROM report_members) m
GROUP BY scope, cs_owner, box
