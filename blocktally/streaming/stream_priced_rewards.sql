WITH lines AS (
    SELECT account, r.block, make_timestamp(time * 1000000) AS timestamp, transaction_hash,
        CASE WHEN gateway = '1Wh4bh' THEN 'securities' ELSE 'validator' END AS reward_type,
        nullif(gateway, '1Wh4bh') AS validator,
        amount / 1e8 AS hnt, price / 1e8 AS usd_oracle_price, hnt * usd_oracle_price AS usd_amount
    FROM rewards r
    ASOF LEFT JOIN (SELECT DISTINCT block FROM oracle_prices) latest ON r.block >= latest.block
    LEFT JOIN oracle_prices p ON p.block = latest.block
)
SELECT account, block, timestamp, reward_type, validator, hnt, usd_oracle_price, usd_amount
FROM lines
