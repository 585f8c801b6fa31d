WITH paying AS (
    SELECT * FROM silver_contracts WHERE arr > 0
), months AS (
    SELECT unnest(generate_series(date_trunc('month', min(start_date)), DATE '2024-03-01', INTERVAL 1 MONTH))::DATE AS month_start
    FROM paying
), monthly AS (
    SELECT month_start, account_id, sum(if(last_day(month_start) BETWEEN start_date AND end_date, arr, 0)) AS revenue
    FROM months, paying
    GROUP BY ALL
), compared AS (
    SELECT
        *,
        lag(revenue, 1, 0) OVER account AS previous,
        sum(revenue) OVER account > revenue AS had_revenue
    FROM monthly
    WINDOW account AS (PARTITION BY account_id ORDER BY month_start)
)
SELECT
    month_start,
    sum(previous)::DECIMAL(20, 2) AS arr_opening,
    sum(if(NOT had_revenue, revenue, 0))::DECIMAL(20, 2) AS arr_new,
    sum(if(had_revenue AND previous = 0, revenue, 0))::DECIMAL(20, 2) AS arr_returned,
    sum(if(previous > 0 AND revenue > previous, revenue - previous, 0))::DECIMAL(20, 2) AS arr_expansion,
    sum(if(revenue > 0 AND revenue < previous, previous - revenue, 0))::DECIMAL(20, 2) AS arr_contraction,
    sum(if(revenue = 0, previous, 0))::DECIMAL(20, 2) AS arr_lost,
    sum(revenue)::DECIMAL(20, 2) AS arr_closing,
    count(*) FILTER (previous > 0) AS accounts_opening,
    count(*) FILTER (previous > 0 AND revenue = 0) AS accounts_lost
FROM compared
GROUP BY month_start
HAVING bool_or(had_revenue OR revenue > 0)
