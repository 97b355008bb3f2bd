WITH wallets AS (
    SELECT max(block) AS last_block, greatest(max(balance), 0) AS peak, arg_max(greatest(balance, 0), block) AS held
    FROM accounts GROUP BY address
)
SELECT max(last_block) AS block, count(*) FILTER (peak > 0) AS wallets, coalesce(sum(peak), 0) / 1e8 AS hnt,
    count(*) FILTER (held > 0) AS holders, coalesce(sum(held), 0) / 1e8 AS circulating_hnt
FROM wallets
