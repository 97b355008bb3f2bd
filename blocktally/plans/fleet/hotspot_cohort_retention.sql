WITH days AS (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day
    FROM (SELECT timezone('UTC', timestamp)::DATE AS day FROM blocks)
),
added AS (
    SELECT g.*, timezone('UTC', timestamp)::DATE AS day
    FROM (FROM gateway_inventory WHERE first_block IS NOT NULL) g ASOF JOIN blocks ON first_block >= height
),
lived AS (
    SELECT address, date_trunc('week', added.day)::DATE AS cohort, week
    FROM added JOIN (SELECT DISTINCT date_trunc('week', day)::DATE AS week FROM days) ON week + 7 > added.day
),
earned AS (
    SELECT gateway AS address, date_trunc('week', make_timestamp(time * 1000000))::DATE AS week, sum(amount) AS units
    FROM rewards WHERE amount > 0 GROUP BY ALL
)
SELECT cohort, ((week - cohort) // 7)::INT AS age, count(*) AS cohort_size, count(units) AS earning,
    earning / cohort_size AS retention, coalesce(sum(units), 0) / 1e8 AS hnt
FROM lived LEFT JOIN earned USING (address, week)
GROUP BY cohort, week
