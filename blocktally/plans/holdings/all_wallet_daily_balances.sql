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
)
SELECT address, day + 1 AS date, low AS block,
    greatest(max(dc_balance), 0) AS dc,
    greatest(max(balance), 0) / 1e8 AS hnt,
    greatest(max(mobile_balance), 0) / 1e8 AS mobile,
    greatest(max(iot_balance), 0) / 1e8 AS iot,
    greatest(max(security_balance), 0) / 1e8 AS hst,
    greatest(max(staked_balance), 0) / 1e8 AS staked_hnt
FROM spans JOIN accounts a ON a.block > low AND a.block <= high
GROUP BY address, day, low
