WITH days AS (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day
    FROM (SELECT timezone('UTC', timestamp)::DATE AS day FROM blocks)
),
periods AS (
    SELECT DISTINCT date_trunc('month', day)::DATE AS month, timezone('UTC', month + INTERVAL 1 MONTH) AS closing
    FROM days
),
closes AS (
    SELECT month, (SELECT arg_max(height, (timestamp, height)) FROM blocks WHERE timestamp <= closing) AS cutoff
    FROM periods
),
held AS (
    SELECT month, address, greatest(balance, 0) AS units,
        len([digits FOR digits IN range(1, 12) IF units >= (10 ** (digits + 7))::BIGINT])::INT AS band
    FROM closes JOIN accounts ON block <= cutoff
    QUALIFY row_number() OVER (PARTITION BY month, address ORDER BY block DESC) = 1
)
SELECT later.month, earlier.band AS from_band, later.band AS to_band, count(*) AS wallets,
    sum(later.units - coalesce(earlier.units, 0)) / 1e8 AS hnt_change,
    count(*) / sum(count(*)) OVER (PARTITION BY later.month, earlier.band) AS share
FROM held later
LEFT JOIN held earlier ON earlier.address = later.address AND earlier.month + INTERVAL 1 MONTH = later.month
GROUP BY later.month, earlier.band, later.band
