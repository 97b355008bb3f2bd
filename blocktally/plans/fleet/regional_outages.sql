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
steps AS (
    SELECT lag(day) OVER (ORDER BY day) AS eve, day FROM working
),
cities AS (
    SELECT steps.day, short_country AS country, short_state AS state, short_city AS city,
        count(*) AS active, count(*) FILTER (later.day IS NULL) AS silent
    FROM earned earlier
    JOIN gateway_inventory USING (address)
    LEFT JOIN locations USING (location)
    JOIN steps ON eve = earlier.day
    LEFT JOIN earned later ON later.address = earlier.address AND later.day = steps.day
    GROUP BY ALL
),
network AS (
    SELECT day, sum(silent) / sum(active) AS rate FROM cities GROUP BY day
)
SELECT cities.*, active * rate AS expected_silent,
    list_sum([
        exp(lgamma(active + 1) - lgamma(k + 1) - lgamma(active - k + 1)) * rate ** k * (1 - rate) ** (active - k)
        FOR k IN range(silent, active + 1)
    ]) AS p_value
FROM cities JOIN network USING (day)
WHERE city IS NOT NULL AND silent >= 5 AND silent > expected_silent AND p_value * (SELECT count(city) FROM cities) <= 0.01
