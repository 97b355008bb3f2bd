WITH pairs AS (
    SELECT height, lag(height) OVER (ORDER BY height) AS previous_height,
        (floor(epoch(timestamp)) - lag(floor(epoch(timestamp))) OVER (ORDER BY height))::BIGINT AS seconds
    FROM blocks
)
SELECT height, previous_height, height - previous_height - 1 AS missing_heights, seconds,
    (SELECT count(*) FROM rewards WHERE block > previous_height AND block < height) AS stranded_entries
FROM pairs
WHERE missing_heights > 0 OR seconds <= 0 OR seconds > 900
