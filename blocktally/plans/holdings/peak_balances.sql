WITH history AS (
    SELECT DISTINCT address, block, greatest(balance, 0) AS balance FROM accounts WHERE balance IS NOT NULL
),
tracked AS (
    SELECT *, max(balance) OVER (PARTITION BY address ORDER BY block) - balance AS fall FROM history
)
SELECT address, max(balance) AS peak, arg_min(block, (-balance, block)) AS peak_block,
    arg_max(balance, block) AS latest, max(fall) AS max_drawdown
FROM tracked
GROUP BY address
HAVING peak > 0
