WITH hotspots AS (
    SELECT *, (SELECT coalesce(sum(amount), 0) FROM rewards WHERE gateway = address) AS earned
    FROM gateway_inventory
)
SELECT CASE grouping(country, state, city) WHEN 0 THEN 'city' WHEN 1 THEN 'state' WHEN 3 THEN 'country'
        ELSE 'world' END AS level,
    country, state, city, count(*) AS hotspots, count(DISTINCT owner) AS owners, sum(earned) / 1e8 AS hnt,
    median(earned / 1e8) AS median_hnt
FROM hotspots LEFT JOIN locations places(location, street, city, state, country) USING (location)
GROUP BY ROLLUP (country, state, city)
HAVING count(*) > 0
