SELECT
    load_date, count(*) AS events, count(*) - count(delay) AS undated, count(*) FILTER (delay < 0) AS ahead,
    count(*) FILTER (delay > 1) AS late, count(*) FILTER (delay > 7) AS very_late,
    max(delay)::INTEGER AS max_delay_days, count(*) FILTER (copy_no > 1) AS repeats
FROM (
    SELECT
        make_timestamp(epoch_us(ingested_at))::DATE AS load_date,
        load_date - event_date AS delay,
        row_number() OVER (
            PARTITION BY org_id, user_id, event_type, event_date, event_time ORDER BY ingested_at, event_id) AS copy_no
    FROM user_activity_events
)
GROUP BY load_date
