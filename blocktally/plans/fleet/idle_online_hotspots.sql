WITH online_hotspots AS (
    SELECT address, owner, (SELECT max(time) FROM rewards WHERE gateway = address AND amount > 0) AS time,
        (SELECT floor(epoch(max(timestamp)))::BIGINT FROM blocks) AS now
    FROM gateway_inventory
    WHERE address IN (SELECT address FROM gateway_status WHERE online = 'online')
)
SELECT address, owner, make_timestamp(time * 1000000) AS last_earned, (now - time) // 86400 AS idle_days
FROM online_hotspots
WHERE time IS NULL OR now - time > 604800
