WITH holdings AS (
    SELECT DISTINCT address, block, asset, amount FROM accounts UNPIVOT (amount FOR asset IN (
        balance AS hnt, dc_balance AS dc, security_balance AS hst,
        mobile_balance AS mobile, iot_balance AS iot, staked_balance AS staked_hnt
    ))
),
starts AS (
    SELECT * FROM holdings QUALIFY amount IS DISTINCT FROM lag(amount) OVER (PARTITION BY address, asset ORDER BY block)
)
SELECT address, asset, block AS from_block, lead(block) OVER (PARTITION BY address, asset ORDER BY block) AS to_block,
    amount
FROM starts
