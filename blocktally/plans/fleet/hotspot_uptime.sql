WITH stamped AS (
    SELECT height, timezone('UTC', timestamp)::DATE AS day FROM blocks
),
working AS (
    SELECT DISTINCT day FROM stamped WHERE day < (SELECT max(day) FROM stamped)
),
earned AS (
    SELECT DISTINCT gateway AS address, day, 1 AS earns FROM rewards ASOF JOIN stamped ON block >= height
    WHERE amount > 0 AND day IN (FROM working) AND gateway IN (SELECT address FROM gateway_inventory)
),
all_days AS (
    SELECT address, day FROM (SELECT address, min(day) AS start FROM earned GROUP BY address) JOIN working ON day >= start
),
spells AS (
    SELECT address, max(if(earns = 1, day, NULL)) OVER (PARTITION BY address ORDER BY day) AS since
    FROM all_days LEFT JOIN earned USING (address, day)
)
SELECT address, min(since) AS first_day, max(since) AS last_day, count(*) AS earning_days,
    count(*) / sum(days) AS uptime, count(*) FILTER (days > 1) AS outages, (max(days) - 1)::INT AS longest_outage_days
FROM (SELECT address, since, count(*) AS days FROM spells GROUP BY ALL)
GROUP BY address
