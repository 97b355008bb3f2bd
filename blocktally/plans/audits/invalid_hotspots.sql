WITH indexes AS (
    SELECT DISTINCT location, try_cast('0x' || location AS BIGINT) AS id, (id >> 52) & 15 AS depth,
        [(id >> (45 - 3 * level)) & 7 FOR level IN range(1, 16)] AS digits
    FROM gateway_inventory
    WHERE regexp_full_match(location, '[0-9a-fA-F]{15}')
),
cells AS (
    SELECT * FROM indexes
    WHERE id >> 56 = 8 AND (id >> 45) & 127 < 122
        AND list_bool_and([(digits[level] = 7) = (level > depth) FOR level IN range(1, 16)])
        AND NOT ((id >> 45) & 127 IN (4, 14, 24, 38, 49, 58, 63, 72, 83, 97, 107, 117)
            AND coalesce([digit FOR digit IN digits IF digit > 0][1], 0) = 1)
)
SELECT address, 'missing_name' AS reason FROM gateway_inventory WHERE name IS NULL
UNION ALL
SELECT address, 'bad_mode' FROM gateway_inventory WHERE coalesce(mode, '') NOT IN ('dataonly', 'full', 'light')
UNION ALL
SELECT address, 'missing_status' FROM gateway_inventory WHERE address NOT IN (SELECT address FROM gateway_status)
UNION ALL
SELECT address, 'bad_status' FROM gateway_inventory
WHERE address IN (SELECT address FROM gateway_status WHERE coalesce(online, '') NOT IN ('online', 'offline'))
UNION ALL
SELECT address, 'bad_location' FROM gateway_inventory
WHERE location IS NOT NULL AND location NOT IN (SELECT location FROM cells)
