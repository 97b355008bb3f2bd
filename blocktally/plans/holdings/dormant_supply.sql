WITH days AS (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day
    FROM (SELECT timezone('UTC', timestamp)::DATE AS day FROM blocks)
),
periods AS (
    SELECT DISTINCT date_trunc('week', day)::DATE AS week, timezone('UTC', week + INTERVAL 1 WEEK) AS closing
    FROM days
),
closes AS (
    SELECT week, (SELECT arg_max(height, (timestamp, height)) FROM blocks WHERE timestamp <= closing) AS cutoff
    FROM periods
),
history AS (
    SELECT DISTINCT address, block, greatest(balance, 0) AS balance FROM accounts WHERE balance IS NOT NULL
),
changes AS (
    SELECT history.*, balance < lag(balance) OVER (PARTITION BY address ORDER BY block) AS fell,
        date_trunc('week', timezone('UTC', timestamp))::DATE AS state_week
    FROM history ASOF LEFT JOIN blocks ON block >= height
),
held AS (
    SELECT week, arg_max(balance, block) AS closing, max(state_week) FILTER (fell) AS spent_in
    FROM closes JOIN changes ON block <= cutoff
    GROUP BY week, address
)
SELECT week, if(spent_in > week, 0, (week - spent_in) // 7)::INT AS idle_weeks, count(*) AS holders,
    sum(closing) / 1e8 AS hnt, sum(closing) / sum(sum(closing)) OVER (PARTITION BY week) AS share
FROM held
WHERE closing > 0
GROUP BY week, idle_weeks
