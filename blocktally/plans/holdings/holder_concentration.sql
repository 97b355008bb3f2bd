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
ranked AS (
    SELECT month, balance::HUGEINT AS x, row_number() OVER (PARTITION BY month ORDER BY balance, address) AS i,
        count(*) OVER (PARTITION BY month) AS n, sum(balance) OVER (PARTITION BY month) AS total,
        sum(balance) OVER (PARTITION BY month ORDER BY balance DESC, address DESC) AS from_top
    FROM held WHERE balance > 0
)
SELECT month, n AS holders, sum((2 * i - n - 1) * x) / (n * total) AS gini, median(x::DOUBLE) / 1e8 AS median_hnt,
    sum(x) FILTER (i > n - ceil(n / 100)) / total AS top_percent_share,
    count(*) FILTER (2 * from_top <= total) + 1 AS majority_holders
FROM ranked
GROUP BY month, n, total
