WITH prices AS (
    SELECT block AS price_block, max(price) AS price FROM oracle_prices GROUP BY block
),
dated AS (
    SELECT *, date_trunc('month', make_timestamp(time * 1000000))::DATE AS month,
        count(DISTINCT block) OVER (PARTITION BY month) AS month_blocks
    FROM rewards
)
SELECT gateway, month, count(*) AS entries, count(DISTINCT block) AS paid_blocks, sum(amount) / 1e8 AS hnt,
    sum((amount / 1e8) * (price / 1e8)) AS usd_amount, paid_blocks / max(month_blocks) AS participation
FROM dated ASOF LEFT JOIN prices ON block >= price_block
WHERE gateway <> '1Wh4bh' AND gateway NOT IN (SELECT address FROM gateway_inventory)
GROUP BY gateway, month
