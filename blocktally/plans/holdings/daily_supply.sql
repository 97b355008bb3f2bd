WITH days AS (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day
    FROM (SELECT timezone('UTC', timestamp)::DATE AS day FROM blocks)
),
windows AS (
    SELECT day, timezone('UTC', day::TIMESTAMP) AS time_low, timezone('UTC', (day + 1)::TIMESTAMP) AS time_high
    FROM days
),
spans AS (
    SELECT *,
        (SELECT arg_min(height, (timestamp, height)) FROM blocks WHERE timestamp >= time_low) AS low,
        (SELECT arg_max(height, (timestamp, height)) FROM blocks WHERE timestamp <= time_high) AS high
    FROM windows
),
peaks AS (
    SELECT day, max(balance) AS peak FROM spans JOIN accounts ON block <= high AND balance > 0 GROUP BY day, address
),
totals AS (
    SELECT day, high, count(peak) AS wallets, coalesce(sum(peak), 0) AS units
    FROM spans LEFT JOIN peaks USING (day) GROUP BY ALL
)
SELECT day + 1 AS date, high AS block, wallets, units / 1e8 AS hnt,
    (units - lag(units) OVER (ORDER BY day))::DECIMAL(38, 0) AS growth
FROM totals
