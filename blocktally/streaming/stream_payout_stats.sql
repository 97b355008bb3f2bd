WITH payouts AS (
    SELECT time, count(*) AS entries, sum(amount) / 1e8 AS hnt FROM rewards GROUP BY time
)
SELECT time_bucket(INTERVAL 6 HOURS, make_timestamp(time * 1000000)) AS period_start, sum(entries)::BIGINT AS entries,
    count(*) AS payouts, min(hnt) AS rewards_min, max(hnt) AS rewards_max, sum(hnt) AS rewards_total,
    coalesce(stddev_samp(hnt), 0) AS rewards_stddev
FROM payouts
GROUP BY period_start
