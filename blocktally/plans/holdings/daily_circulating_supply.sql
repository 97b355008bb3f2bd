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
prices AS (
    SELECT block AS price_block, max(price) AS price FROM oracle_prices GROUP BY block
),
closes AS (
    SELECT day, high, price FROM spans ASOF LEFT JOIN prices ON high >= price_block
),
held AS (
    SELECT day, address, block, greatest(balance, 0) AS free, greatest(staked_balance, 0) AS staked
    FROM closes JOIN accounts ON block <= high
    QUALIFY row_number() OVER (PARTITION BY day, address ORDER BY block DESC) = 1
)
SELECT day + 1 AS date, high AS block, count(*) FILTER (free > 0) AS holders, coalesce(sum(free), 0) / 1e8 AS hnt,
    coalesce(sum(staked), 0) / 1e8 AS staked_hnt, hnt * (price / 1e8) AS usd_value
FROM closes LEFT JOIN held USING (day)
GROUP BY day, high, price
