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
lives AS (
    SELECT if(mode IN ('dataonly', 'full', 'light'), mode, 'unknown') AS kind, (last_day - first_day)::INT AS age,
        (SELECT count(*) FROM working WHERE day > last_day) >= 14 AS has_stopped
    FROM (SELECT address, min(day) AS first_day, max(day) AS last_day FROM earned GROUP BY address)
    JOIN gateway_inventory USING (address)
),
ages AS (
    SELECT mode, age_days, count(*) AS at_risk, count(*) FILTER (has_stopped AND age = age_days) AS stopped
    FROM (SELECT DISTINCT kind AS mode, age AS age_days FROM lives) JOIN lives ON kind = mode AND age >= age_days
    GROUP BY mode, age_days
)
SELECT *, product(1 - stopped / at_risk) OVER (PARTITION BY mode ORDER BY age_days) AS survival FROM ages
