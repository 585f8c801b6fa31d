WITH moments AS (
    SELECT org_id, trim(user_id, ' ') AS user_id, epoch(event_date + event_time::TIME) AS moment, count(*) AS events
    FROM (SELECT DISTINCT org_id, user_id, event_type, event_date, event_time FROM past_events)
    WHERE user_id IS NOT NULL AND regexp_full_match(event_time, '([01][0-9]|2[0-3])(:[0-5][0-9]){2}')
    GROUP BY ALL
), gaps AS (
    SELECT *, moment - lag(moment) OVER (PARTITION BY org_id, user_id ORDER BY moment) AS gap FROM moments
)
SELECT org_id, user_id, to_timestamp(min(moment)) AS session_start, to_timestamp(max(moment)) AS session_end,
       sum(events)::BIGINT AS events
FROM (
    SELECT *, count(*) FILTER (gap > 1800) OVER (PARTITION BY org_id, user_id ORDER BY moment) AS session_no FROM gaps
)
GROUP BY org_id, user_id, session_no
