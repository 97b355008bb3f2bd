WITH history AS (
    SELECT DISTINCT address, block, greatest(balance, 0) AS balance FROM accounts WHERE balance IS NOT NULL
),
changes AS (
    SELECT *, balance - lag(balance, 1, 0) OVER (PARTITION BY address ORDER BY block) AS change FROM history
)
SELECT timezone('UTC', timestamp)::DATE AS day,
    sum(greatest(change, 0))::DECIMAL(38, 0) AS inflow, sum(greatest(-change, 0))::DECIMAL(38, 0) AS outflow,
    count(DISTINCT address) FILTER (change > 0) AS wallets_in,
    count(DISTINCT address) FILTER (change < 0) AS wallets_out
FROM changes ASOF JOIN blocks ON block >= height
GROUP BY day
