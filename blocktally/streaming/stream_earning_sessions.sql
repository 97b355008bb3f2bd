WITH marked AS (
    SELECT gateway, time, amount, time - lag(time) OVER (PARTITION BY gateway ORDER BY time) > 259200 AS after_gap
    FROM rewards WHERE gateway <> '1Wh4bh' AND amount > 0
),
numbered AS (
    SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY gateway ORDER BY time) AS session FROM marked
)
SELECT gateway, make_timestamp(min(time) * 1000000) AS session_start,
    make_timestamp(max(time) * 1000000) AS session_end, count(*) AS entries, sum(amount) / 1e8 AS hnt
FROM numbered
GROUP BY gateway, session
