WITH pairs AS (
    SELECT address, block, lag(block) OVER wallet AS previous_block,
        balance::HUGEINT - lag(balance) OVER wallet AS change
    FROM (SELECT DISTINCT address, block, balance FROM accounts WHERE balance IS NOT NULL)
    WINDOW wallet AS (PARTITION BY address ORDER BY block)
)
SELECT address, p.block, previous_block, count(amount) AS entries, change::DECIMAL(38, 0) AS balance_change,
    coalesce(sum(amount), 0)::DECIMAL(38, 0) AS rewarded, balance_change - rewarded AS unexplained
FROM pairs p LEFT JOIN rewards r ON account = address AND r.block > previous_block AND r.block <= p.block
GROUP BY address, p.block, previous_block, change
HAVING change <> coalesce(sum(amount), 0)
