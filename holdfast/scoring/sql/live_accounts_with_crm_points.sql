-- The points for each tier of the health score, plus those for each tier of the NPS.
SELECT
    *,
    CASE WHEN health_score < 30 THEN 15 WHEN health_score < 50 THEN 10 WHEN health_score < 70 THEN 5 ELSE 0 END
        + CASE WHEN nps_score <= 3 THEN 10 WHEN nps_score <= 6 OR nps_score IS NULL THEN 5 ELSE 0 END AS sinal_crm
FROM live_accounts
