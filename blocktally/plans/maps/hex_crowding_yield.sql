WITH hotspots AS (
    SELECT *, (SELECT coalesce(sum(amount), 0) FROM rewards WHERE gateway = address) AS earned
    FROM gateway_inventory
),
crowded AS (
    SELECT least(count(*) OVER (PARTITION BY location_hex), 10)::INT AS crowding,
        CASE WHEN mode IN ('dataonly', 'full', 'light') THEN mode ELSE 'unknown' END AS mode, earned / 1e8 AS hnt
    FROM hotspots WHERE location_hex IS NOT NULL
)
SELECT crowding, mode, count(*) AS hotspots, avg(hnt) AS avg_hnt, quantile_cont(hnt, 0.5) AS median_hnt,
    quantile_cont(hnt, 0.9) AS p90_hnt
FROM crowded
GROUP BY ALL
