WITH RECURSIVE ties AS (
    SELECT * FROM (SELECT gateway, account FROM rewards UNION SELECT address, owner FROM gateway_inventory)
    WHERE gateway <> '1Wh4bh'
),
links AS (
    SELECT DISTINCT a.account, b.account AS other FROM ties a JOIN ties b USING (gateway)
),
reached(account, hops, via) USING KEY (account) AS (
    (SELECT owner, 0, NULL::VARCHAR FROM gateway_inventory GROUP BY owner ORDER BY count(*) DESC, owner LIMIT 1)
    UNION ALL
    SELECT other, hops + 1, min(account)
    FROM reached JOIN links USING (account)
    WHERE other NOT IN (SELECT account FROM recurring.reached)
    GROUP BY other, hops
)
SELECT account, hops, via
FROM reached
