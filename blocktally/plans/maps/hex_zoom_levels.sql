WITH indexes AS (
    SELECT DISTINCT location_hex, try_cast('0x' || location_hex AS BIGINT) AS id, (id >> 52) & 15 AS depth,
        [(id >> (45 - 3 * level)) & 7 FOR level IN range(1, 16)] AS digits
    FROM gateway_inventory
    WHERE regexp_full_match(location_hex, '[0-9a-fA-F]{15}')
),
cells AS (
    SELECT * FROM indexes
    WHERE id >> 56 = 8 AND (id >> 45) & 127 < 122
        AND list_bool_and([(digits[level] = 7) = (level > depth) FOR level IN range(1, 16)])
        AND NOT ((id >> 45) & 127 IN (4, 14, 24, 38, 49, 58, 63, 72, 83, 97, 107, 117)
            AND coalesce([digit FOR digit IN digits IF digit > 0][1], 0) = 1)
),
hotspots AS (
    SELECT *, (SELECT coalesce(sum(amount), 0) FROM rewards WHERE gateway = address) AS earned
    FROM gateway_inventory
)
SELECT level::INT AS resolution,
    printf('%x', (id - ((8 - level) << 52)) | ((1::BIGINT << (45 - 3 * level)) - 1)) AS cell,
    count(*) AS hotspots, count(DISTINCT id) AS hexes, sum(earned) / 1e8 AS hnt
FROM hotspots JOIN cells USING (location_hex), range(9) levels(level)
WHERE depth = 8
GROUP BY ALL
