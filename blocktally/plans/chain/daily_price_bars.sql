WITH prices AS (
    SELECT block AS price_block, max(price) AS price FROM oracle_prices GROUP BY block
),
priced AS (
    SELECT height, timezone('UTC', timestamp)::DATE AS day, price / 1e8 AS price
    FROM blocks ASOF JOIN prices ON height >= price_block
),
weighted AS (
    SELECT day, sum(amount * price) / sum(amount) AS reward_weighted_price
    FROM priced JOIN rewards ON block = height AND amount > 0
    GROUP BY day
)
SELECT day, arg_min(price, height) AS price_open, max(price) AS price_high, min(price) AS price_low,
    arg_max(price, height) AS price_close, avg(price) AS price_avg, reward_weighted_price
FROM priced LEFT JOIN weighted USING (day)
GROUP BY ALL
