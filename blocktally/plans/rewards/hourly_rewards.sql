WITH hours AS (
    SELECT unnest(generate_series(min(day), max(day) + INTERVAL 23 HOUR, INTERVAL 1 HOUR)) AS time_low
    FROM (SELECT date_trunc('day', timezone('UTC', timestamp))::TIMESTAMP AS day FROM blocks)
),
stamps AS (
    SELECT timezone('UTC', timestamp) AS stamp, min(height) AS lowest, max(height) AS highest FROM blocks GROUP BY 1
),
spans AS (
    SELECT time_low, time_high, opening.lowest AS block_low, closing.highest AS block_high
    FROM (SELECT time_low, time_low + INTERVAL 1 HOUR AS time_high FROM hours)
    ASOF LEFT JOIN stamps opening ON time_low <= opening.stamp
    ASOF LEFT JOIN stamps closing ON time_high >= closing.stamp
)
SELECT spans.*,
    if(block_low IS NULL OR block_high IS NULL, NULL, count(amount)) AS entries,
    if(block_low IS NULL OR block_high IS NULL, NULL, coalesce(sum(amount), 0) / 1e8) AS hnt
FROM spans LEFT JOIN rewards ON block BETWEEN block_low AND block_high
GROUP BY time_low, time_high, block_low, block_high
