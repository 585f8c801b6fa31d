WITH followed AS (
    SELECT risk_level, churned, (outcome_date - DATE '2024-03-31')::INTEGER AS day_no
    FROM known_outcomes WHERE day_no > 0
)
SELECT *, product(1 - cancelled / exposed) OVER (PARTITION BY risk_level ORDER BY day_no) AS survival
FROM (
    SELECT
        risk_level,
        day_no,
        (SELECT count(*) FROM followed WHERE risk_level = f.risk_level AND day_no >= f.day_no) AS exposed,
        count_if(churned)::BIGINT AS cancelled,
        count_if(NOT churned)::BIGINT AS censored
    FROM followed f
    GROUP BY risk_level, day_no
)
