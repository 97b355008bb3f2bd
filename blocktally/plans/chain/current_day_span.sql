WITH today AS (
    SELECT TIMESTAMPTZ '2024-03-10 00:00:00+00' AS time_low, TIMESTAMPTZ '2024-03-11 00:00:00+00' AS time_high
),
spans AS (
    SELECT *,
        (SELECT arg_min(height, (timestamp, height)) FROM blocks WHERE timestamp >= time_low) AS low,
        (SELECT arg_max(height, (timestamp, height)) FROM blocks WHERE timestamp <= time_high) AS high
    FROM today
)
SELECT timezone('UTC', time_low) AS time_low, timezone('UTC', time_high) AS time_high,
    low AS block_low, high AS block_high
FROM spans
