-- A run starts on a day whose eve no contract covers, and ends on the next day whose morrow none covers.
WITH starts AS (
    SELECT DISTINCT account_id, start_date AS cover_start FROM silver_contracts c
    WHERE NOT EXISTS (
        FROM silver_contracts WHERE account_id = c.account_id AND c.start_date - 1 BETWEEN start_date AND end_date)
), ends AS (
    SELECT account_id, end_date FROM silver_contracts c
    WHERE NOT EXISTS (
        FROM silver_contracts WHERE account_id = c.account_id AND c.end_date + 1 BETWEEN start_date AND end_date)
), runs AS (
    SELECT account_id, cover_start, min(if(end_date > cover_start, end_date, NULL)) AS cover_end,
           max(if(end_date < cover_start, end_date, NULL)) AS previous_end
    FROM starts JOIN ends USING (account_id)
    GROUP BY account_id, cover_start
)
SELECT account_id, cover_start, cover_end, count(*) AS contracts,
       (cover_start - previous_end - 1)::INTEGER AS lapse_days
FROM runs JOIN silver_contracts USING (account_id)
WHERE start_date BETWEEN cover_start AND cover_end
GROUP BY account_id, cover_start, cover_end, previous_end
