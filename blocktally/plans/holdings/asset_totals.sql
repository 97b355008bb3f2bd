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
    SELECT month, accounts.*
    FROM closes JOIN accounts ON block <= cutoff
    QUALIFY row_number() OVER (PARTITION BY month, address ORDER BY block DESC) = 1
),
holdings AS (
    SELECT month, asset, amount FROM held UNPIVOT (amount FOR asset IN (
        balance AS hnt, dc_balance AS dc, security_balance AS hst,
        mobile_balance AS mobile, iot_balance AS iot, staked_balance AS staked_hnt
    ))
    WHERE amount > 0
),
wanted AS (
    SELECT month, unnest(['hnt', 'dc', 'hst', 'mobile', 'iot', 'staked_hnt']) AS asset FROM closes
)
SELECT month, asset, count(amount) AS holders, coalesce(sum(amount), 0)::DECIMAL(38, 0) AS total,
    coalesce(max(amount), 0) AS largest
FROM wanted LEFT JOIN holdings USING (month, asset)
GROUP BY month, asset
