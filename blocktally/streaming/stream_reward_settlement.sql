WITH payments AS (
    SELECT account, block, count(*) AS entries, sum(amount)::DECIMAL(38, 0) AS amount FROM rewards GROUP BY account, block
)
SELECT p.*, min(a.block) AS settled_block
FROM payments p LEFT JOIN accounts a ON address = account AND a.block BETWEEN p.block AND p.block + 100
GROUP BY ALL
