SELECT *, lag(block) OVER wallet AS previous_block, lag(balance) OVER wallet AS previous_balance
FROM (SELECT DISTINCT address, block, balance FROM accounts WHERE balance >= 0)
WINDOW wallet AS (PARTITION BY address ORDER BY block)
QUALIFY previous_balance >= 1000000000 AND previous_balance >= 2 * balance::HUGEINT
