WITH stamps AS (
    SELECT epoch_us(timestamp) AS micros, min(height) AS lowest, max(height) AS highest FROM blocks GROUP BY ALL
)
SELECT time, earlier.highest AS block_before, later.lowest AS block_after, count(*) AS entries,
    count(*) FILTER (block IS DISTINCT FROM earlier.highest AND block IS DISTINCT FROM later.lowest)
        AS entries_elsewhere
FROM rewards
ASOF LEFT JOIN stamps earlier ON time * 1000000 >= earlier.micros
ASOF LEFT JOIN stamps later ON time * 1000000 <= later.micros
GROUP BY time, earlier.highest, later.lowest
