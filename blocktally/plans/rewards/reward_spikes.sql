WITH earning_days AS (
    SELECT gateway, make_timestamp(time * 1000000)::DATE AS day, sum(amount) AS units
    FROM rewards WHERE gateway <> '1Wh4bh' GROUP BY ALL HAVING units > 0
),
compared AS (
    SELECT today.*, list(past.units ORDER BY past.units) AS sums, count(*)::INT AS n
    FROM earning_days today
    JOIN earning_days past ON past.gateway = today.gateway AND today.day - past.day BETWEEN 1 AND 28
    GROUP BY ALL
)
SELECT gateway, day, units / 1e8 AS hnt, (sums[(n + 1) // 2] + sums[n // 2 + 1]) / 2e8 AS baseline_hnt,
    n AS baseline_days
FROM compared
WHERE n >= 7 AND units > 5 * (sums[(n + 1) // 2] + sums[n // 2 + 1])
