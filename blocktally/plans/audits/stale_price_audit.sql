WITH reports AS (
    SELECT block AS price_block, lead(block) OVER (ORDER BY block) AS next_block,
        max(price) / 1e8 AS usd_price, lead(max(price)) OVER (ORDER BY block) / 1e8 AS next_usd_price
    FROM oracle_prices GROUP BY block
)
SELECT price_block, next_block, usd_price, next_usd_price, max(block - price_block) AS oldest_blocks,
    count(*) AS entries, sum(amount) / 1e8 AS hnt, hnt * (next_usd_price - usd_price) AS usd_at_stake
FROM rewards ASOF JOIN reports ON block >= price_block
GROUP BY price_block, next_block, usd_price, next_usd_price
