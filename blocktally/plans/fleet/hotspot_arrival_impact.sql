WITH chain AS (
    SELECT height, timezone('UTC', timestamp) AS stamp FROM blocks
),
stamps AS (
    SELECT stamp, min(height) AS lowest, max(height) AS highest FROM chain GROUP BY stamp
),
times AS (
    SELECT address, location_hex AS hex, day_count,
        stamp + to_days(least(day_count, 0)) AS time_low, stamp + to_days(greatest(day_count, 0)) AS time_high
    FROM gateway_inventory ASOF JOIN chain ON first_block >= height, (VALUES (-7), (7)) AS counts(day_count)
),
windows AS (
    SELECT times.*, opening.lowest AS block_low, closing.highest AS block_high
    FROM times ASOF JOIN stamps opening ON time_low <= opening.stamp ASOF JOIN stamps closing ON time_high >= closing.stamp
),
earned AS (
    SELECT gateway, location_hex, block, amount FROM rewards JOIN gateway_inventory ON gateway = address
)
SELECT * EXCLUDE (hex),
    time_low >= (SELECT min(stamp) FROM chain) AND time_high <= (SELECT max(stamp) FROM chain) AS complete,
    (
        SELECT coalesce(sum(amount), 0) FROM earned WHERE gateway = address AND block BETWEEN block_low AND block_high
    )::DECIMAL(38, 0) AS own_amount,
    if(hex IS NULL, NULL, (
        SELECT coalesce(sum(amount), 0) FROM earned
        WHERE location_hex = hex AND gateway <> address AND block BETWEEN block_low AND block_high
    ))::DECIMAL(38, 0) AS others_amount
FROM windows
