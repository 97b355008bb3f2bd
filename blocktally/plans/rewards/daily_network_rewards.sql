WITH days AS (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day
    FROM (SELECT timezone('UTC', timestamp)::DATE AS day FROM blocks)
),
windows AS (
    SELECT day, timezone('UTC', day::TIMESTAMP) AS time_low, timezone('UTC', (day + 1)::TIMESTAMP) AS time_high
    FROM days
),
spans AS (
    SELECT *,
        (SELECT arg_min(height, (timestamp, height)) FROM blocks WHERE timestamp >= time_low) AS low,
        (SELECT arg_max(height, (timestamp, height)) FROM blocks WHERE timestamp <= time_high) AS high
    FROM windows
),
payouts AS (
    SELECT day, sum(amount) / 1e8 AS hnt FROM spans JOIN rewards ON block BETWEEN low AND high GROUP BY day, time
)
SELECT day, count(hnt) AS payouts,
    coalesce(min(hnt), 0) AS rewards_min,
    coalesce(max(hnt), 0) AS rewards_max,
    coalesce(sum(hnt), 0) AS rewards_total,
    coalesce(avg(hnt), 0) AS rewards_avg,
    coalesce(median(hnt), 0) AS rewards_median,
    coalesce(stddev_samp(hnt), 0) AS rewards_stddev
FROM days LEFT JOIN payouts USING (day)
GROUP BY day
