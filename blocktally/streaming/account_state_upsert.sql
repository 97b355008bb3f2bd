SELECT *, min(block) OVER wallet AS first_block, greatest(max(balance) OVER wallet, 0) AS peak_balance
FROM accounts
WINDOW wallet AS (PARTITION BY address)
QUALIFY row_number() OVER (PARTITION BY address ORDER BY block DESC) = 1
