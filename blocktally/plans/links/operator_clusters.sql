WITH RECURSIVE ties AS (
    SELECT * FROM (SELECT gateway, account FROM rewards UNION SELECT address, owner FROM gateway_inventory)
    WHERE gateway <> '1Wh4bh'
),
links AS (
    SELECT DISTINCT a.account, b.account AS other FROM ties a JOIN ties b USING (gateway)
),
reach AS (
    SELECT account, other FROM links
    UNION
    SELECT reach.account, links.other FROM reach JOIN links ON links.account = reach.other
),
members AS (
    SELECT account, min(other) AS cluster FROM reach GROUP BY account
),
sizes AS (
    SELECT cluster, count(DISTINCT account) AS cluster_wallets, count(DISTINCT gateway) AS cluster_gateways
    FROM members JOIN ties USING (account) GROUP BY cluster
)
SELECT account, cluster, cluster_wallets, cluster_gateways
FROM members JOIN sizes USING (cluster)
