WITH prices AS (
    SELECT block AS price_block, max(price) AS price FROM oracle_prices GROUP BY block
),
months AS (
    SELECT account, date_trunc('month', make_timestamp(time * 1000000))::DATE AS month,
        CASE WHEN gateway = '1Wh4bh' THEN 'securities' ELSE 'validator' END AS reward_type,
        count(*) AS entries, count(*) - count(price) AS unpriced_entries, sum(amount) / 1e8 AS hnt,
        sum((amount / 1e8) * (price / 1e8)) AS usd_amount
    FROM rewards ASOF LEFT JOIN prices ON block >= price_block
    GROUP BY ALL
)
SELECT *, sum(usd_amount) OVER (PARTITION BY account, reward_type, year(month) ORDER BY month) AS usd_year_to_date
FROM months
