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
hotspots AS (
    SELECT address, location_hex AS hex, count(*) OVER (PARTITION BY location_hex) AS count
    FROM gateway_inventory WHERE location_hex IS NOT NULL
)
SELECT day, hex, sum(amount) / 1e8 AS amount, count(DISTINCT gateway) AS earning, count
FROM spans JOIN rewards ON block BETWEEN low AND high JOIN hotspots ON address = gateway
GROUP BY day, hex, count
