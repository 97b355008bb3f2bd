WITH days AS (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day
    FROM (SELECT timezone('UTC', timestamp)::DATE AS day FROM blocks)
),
periods AS (
    SELECT DISTINCT date_trunc('week', day)::DATE AS week, timezone('UTC', week + INTERVAL 1 WEEK) AS closing
    FROM days
),
closes AS (
    SELECT week, (SELECT arg_max(height, (timestamp, height)) FROM blocks WHERE timestamp <= closing) AS cutoff
    FROM periods
),
held AS (
    SELECT week, accounts.*
    FROM closes JOIN accounts ON block <= cutoff
    QUALIFY row_number() OVER (PARTITION BY week, address ORDER BY block DESC) = 1
),
listed AS (
    SELECT week, row_number() OVER (PARTITION BY week ORDER BY balance DESC, address)::INT AS position, address,
        balance / 1e8 AS hnt, balance / sum(balance) OVER (PARTITION BY week) AS share
    FROM held WHERE balance > 0
    QUALIFY position <= 100
)
SELECT listed.*, earlier.position AS previous_position
FROM listed LEFT JOIN listed earlier ON earlier.address = listed.address AND earlier.week = listed.week - 7
