WITH windows AS (
    SELECT window_id, coalesce(day_count, -1) AS length,
        timezone('UTC', (report_date + least(length, 0)::INT)::TIMESTAMP) AS time_low,
        timezone('UTC', (report_date + greatest(length, 0)::INT)::TIMESTAMP) AS time_high
    FROM report_windows
),
spans AS (
    SELECT *,
        (SELECT arg_min(height, (timestamp, height)) FROM blocks WHERE timestamp >= time_low) AS low,
        (SELECT arg_max(height, (timestamp, height)) FROM blocks WHERE timestamp <= time_high) AS high
    FROM windows
),
earned AS (
    SELECT window_id, gateway AS address, sum(amount) AS units
    FROM spans JOIN rewards ON block BETWEEN low AND high
    GROUP BY ALL
),
totals AS (
    SELECT window_id, length, location_hex AS hex, count(*) AS count,
        CASE WHEN low IS NOT NULL AND high IS NOT NULL THEN coalesce(sum(units), 0) / 1e8 END AS amount
    FROM spans
    JOIN gateway_inventory ON location_hex IS NOT NULL
    LEFT JOIN earned USING (window_id, address)
    GROUP BY window_id, length, location_hex, low, high
)
SELECT window_id, hex, amount, count, CASE WHEN abs(length) > 1 THEN amount / abs(length) END AS avg
FROM totals
