WITH history AS (
    SELECT DISTINCT address, block, greatest(balance, 0) AS balance FROM accounts WHERE balance IS NOT NULL
),
changes AS (
    SELECT *, balance - lag(balance, 1, 0) OVER (PARTITION BY address ORDER BY block) AS change FROM history
),
prices AS (
    SELECT block AS price_block, max(price) AS price FROM oracle_prices GROUP BY block
),
moves AS (
    SELECT address, block, change, coalesce(price, 0) AS price, timezone('UTC', timestamp)::DATE AS day,
        sum(abs(change)) OVER (PARTITION BY address, change > 0 ORDER BY block) AS last_unit
    FROM changes ASOF LEFT JOIN prices ON block >= price_block ASOF LEFT JOIN blocks ON block >= height
    WHERE change <> 0
)
SELECT sale.address, sale.block AS disposed_block, lot.block AS acquired_block,
    (least(lot.last_unit, sale.last_unit) - greatest(lot.last_unit - lot.change, sale.last_unit + sale.change))::BIGINT
        AS units,
    (sale.day - lot.day)::INT AS held_days,
    units / 1e8 * (sale.price / 1e8) AS proceeds_usd,
    units / 1e8 * (lot.price / 1e8) AS cost_usd,
    units / 1e8 * ((sale.price - lot.price) / 1e8) AS gain_usd
FROM moves sale JOIN moves lot ON lot.address = sale.address
WHERE sale.change < 0 AND lot.change > 0
    AND lot.last_unit > sale.last_unit + sale.change AND sale.last_unit > lot.last_unit - lot.change
