WITH dated AS (
    SELECT gateway, amount, make_timestamp(time * 1000000)::DATE AS day FROM rewards
),
earned AS (
    SELECT location_hex AS hex, day, sum(amount) / 1e8 AS hnt
    FROM dated JOIN gateway_inventory ON address = gateway WHERE location_hex IS NOT NULL GROUP BY ALL
),
calendar AS (
    SELECT hex, min(day) AS first_day, unnest(generate_series((SELECT max(day) FROM dated) - min(day))) AS x
    FROM earned GROUP BY hex
),
series AS (
    SELECT calendar.*, coalesce(hnt, 0) AS y
    FROM calendar LEFT JOIN earned ON earned.hex = calendar.hex AND day = first_day + x::INT
)
SELECT hex, first_day, count(*)::INT AS day_count, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept,
    CASE WHEN min(y) < max(y) THEN regr_r2(y, x) END AS r_squared
FROM series
GROUP BY hex, first_day
HAVING day_count >= 14
