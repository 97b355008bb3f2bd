WITH chain AS (
    SELECT height, epoch_us(timestamp) AS micros, date_trunc('month', timezone('UTC', timestamp))::DATE AS month FROM blocks
),
states AS (
    SELECT DISTINCT address, block, greatest(staked_balance, 0) AS stake FROM accounts
),
moments AS (
    SELECT * FROM (SELECT DISTINCT address FROM states WHERE stake > 0), chain
),
stakes AS (
    SELECT moments.address, month, avg(coalesce(stake, 0)) / 1e8 AS staked
    FROM moments ASOF LEFT JOIN states ON moments.address = states.address AND height >= block
    GROUP BY ALL
    HAVING staked > 0
),
earned AS (
    SELECT account AS address, month, count(DISTINCT gateway) AS gateways, sum(amount) / 1e8 AS hnt
    FROM rewards ASOF JOIN chain ON block >= height
    WHERE gateway <> '1Wh4bh' AND gateway NOT IN (SELECT address FROM gateway_inventory)
    GROUP BY ALL
),
months AS (
    SELECT month, (max(micros) - min(micros)) / 86400e6 AS days FROM chain GROUP BY month
)
SELECT address, month, coalesce(staked, 0) AS avg_staked_hnt, coalesce(gateways, 0) AS validators,
    coalesce(hnt, 0) AS reward_hnt, reward_hnt / staked * 365 / nullif(days, 0) AS annual_yield
FROM stakes FULL JOIN earned USING (address, month) JOIN months USING (month)
