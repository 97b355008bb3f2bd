WITH states AS (
    SELECT DISTINCT address, block, greatest(balance, 0) AS balance FROM accounts
),
moments AS (
    SELECT address, height, date_trunc('month', timezone('UTC', timestamp))::DATE AS month
    FROM (SELECT DISTINCT address FROM accounts), blocks
)
SELECT moments.address, month, avg(coalesce(balance, 0)) / 1e8 AS avg_hnt, min(coalesce(balance, 0)) / 1e8 AS min_hnt,
    count(*) FILTER (balance > 0) AS funded_blocks
FROM moments ASOF LEFT JOIN states ON moments.address = states.address AND height >= block
GROUP BY ALL
HAVING count(block) > 0
