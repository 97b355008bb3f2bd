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
),
expected AS (
    SELECT address, location, location_hex, printf('88%013x', (id & ((1::BIGINT << 52) - 1)) | 2097151) AS true_hex
    FROM gateway_inventory JOIN cells USING (location)
    WHERE depth >= 8
)
SELECT *,
    CASE WHEN location_hex IS NULL THEN 'missing'
         WHEN lower(location_hex) = true_hex THEN 'other_case' ELSE 'other_hex' END AS reason,
    (SELECT coalesce(sum(amount), 0) FROM rewards WHERE gateway = address) / 1e8 AS hnt
FROM expected
WHERE location_hex IS DISTINCT FROM true_hex
