WITH earned AS (
    SELECT date_trunc('week', make_timestamp(time * 1000000))::DATE AS week,
        CASE WHEN gateway = '1Wh4bh' THEN 'securities' ELSE 'validator' END AS reward_type,
        account, sum(amount) AS amount
    FROM rewards WHERE amount > 0 GROUP BY ALL
),
ranked AS (
    SELECT *, sum(amount) OVER (PARTITION BY week, reward_type) AS total,
        sum(amount) OVER (PARTITION BY week, reward_type ORDER BY amount DESC, account) - amount AS above
    FROM earned
)
SELECT week, reward_type, count(*) AS wallets, sum(amount) / 1e8 AS hnt, max(amount / total) AS top_share,
    sum((amount / total) ** 2) AS herfindahl, count(*) FILTER (2 * above <= total) AS majority_wallets
FROM ranked
GROUP BY week, reward_type
