WITH windows AS (
    SELECT window_id, coalesce(day_count, 1) AS length,
        timezone('UTC', (report_date + least(length, 0)::INT)::TIMESTAMP) AS time_low,
        timezone('UTC', (report_date + greatest(length, 0)::INT)::TIMESTAMP) AS time_high
    FROM report_windows
),
spans AS (
    SELECT *,
        (SELECT arg_min(height, (timestamp, height)) FROM blocks WHERE timestamp >= time_low) AS low,
        (SELECT arg_max(height, (timestamp, height)) FROM blocks WHERE timestamp <= time_high) AS high
    FROM windows
)
SELECT window_id, timezone('UTC', time_low) AS time_low, timezone('UTC', time_high) AS time_high,
    low AS block_low, high AS block_high
FROM spans
