WITH payees AS (
    SELECT gateway, block, min(account) AS account, count(*) AS entries, sum(amount) AS amount
    FROM rewards WHERE gateway <> '1Wh4bh' GROUP BY gateway, block
),
marked AS (
    SELECT *, account IS DISTINCT FROM lag(account) OVER (PARTITION BY gateway ORDER BY block) AS is_new FROM payees
),
numbered AS (
    SELECT *, sum(is_new::INT) OVER (PARTITION BY gateway ORDER BY block)::INT AS tenure FROM marked
)
SELECT gateway, tenure, account, min(block) AS first_block, max(block) AS last_block,
    sum(entries)::BIGINT AS entries, sum(amount)::DECIMAL(38, 0) AS amount
FROM numbered
GROUP BY gateway, tenure, account
