-- The gold table with a 1 or null per level, and revenue in cents, for easy counting and exact division.
SELECT
    *,
    if(risk_level = 'Alto', 1, NULL) AS high,
    if(risk_level = 'Medio', 1, NULL) AS medium,
    if(risk_level = 'Baixo', 1, NULL) AS low,
    (mrr * 100)::BIGINT AS cents
FROM gold_scores
