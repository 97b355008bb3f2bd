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
SELECT day, low AS block_low, high AS block_high,
    (SELECT count(*) FROM blocks WHERE timestamp >= time_low AND timestamp < time_high) AS block_count,
    (SELECT count(*) FROM blocks WHERE timestamp = time_high) AS shared_blocks
FROM spans
