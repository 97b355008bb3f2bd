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
    SELECT address, change > 0 AS acquires, abs(change) AS units, coalesce(price, 0) / 1e8 AS usd,
        sum(abs(change)) OVER (PARTITION BY address, change > 0 ORDER BY block) AS last_unit
    FROM changes ASOF LEFT JOIN prices ON block >= price_block
    WHERE change <> 0
),
disposals AS (
    SELECT address, sum(units) AS disposed, sum(units / 1e8 * usd) AS proceeds_usd
    FROM moves WHERE NOT acquires GROUP BY address
),
lots AS (
    SELECT *, least(greatest(last_unit - disposed, 0), units) AS left_over
    FROM moves JOIN disposals USING (address) WHERE acquires
)
SELECT address, disposed::DECIMAL(38, 0) AS disposed, proceeds_usd, sum((units - left_over) / 1e8 * usd) AS cost_usd,
    sum(left_over / 1e8 * usd) AS held_cost_usd
FROM lots
GROUP BY ALL
