WITH hotspots AS (
    SELECT *, (SELECT coalesce(sum(amount), 0) FROM rewards WHERE gateway = address) AS earned
    FROM gateway_inventory
)
SELECT owner, count(*) AS hotspots,
    count(*) FILTER (address IN (SELECT address FROM gateway_status WHERE online = 'online')) AS online_hotspots,
    count(DISTINCT location_hex) AS hexes, sum(earned) / 1e8 AS fleet_hnt,
    sum((SELECT coalesce(sum(amount), 0) FROM rewards WHERE gateway = address AND account = owner)) / 1e8 AS owner_hnt,
    first(address ORDER BY earned DESC, address) AS best_hotspot
FROM hotspots
GROUP BY owner
