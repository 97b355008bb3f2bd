SELECT time, make_timestamp(time * 1000000) AS timestamp, count(*) AS entries, count(DISTINCT account) AS wallets,
    count(DISTINCT gateway) FILTER (gateway <> '1Wh4bh') AS gateways, sum(amount) / 1e8 AS hnt
FROM rewards
GROUP BY time
