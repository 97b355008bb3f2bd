WITH windows AS (
    SELECT window_id, coalesce(day_count, -1) AS length,
        timezone('UTC', (report_date + least(length, 0)::INT)::TIMESTAMP) AS time_low,
        timezone('UTC', (report_date + greatest(length, 0)::INT)::TIMESTAMP) AS time_high
    FROM report_windows
),
spans AS (
    SELECT *,
        (SELECT arg_min(height, (timestamp, height)) FROM blocks WHERE timestamp >= time_low) AS low,
        (SELECT arg_max(height, (timestamp, height)) FROM blocks WHERE timestamp <= time_high) AS high
    FROM windows
),
payouts AS (
    SELECT window_id, sum(amount) / 1e8 AS hnt
    FROM spans JOIN rewards ON block BETWEEN low AND high
    GROUP BY window_id, time
),
described AS (
    SELECT window_id,
        coalesce(min(hnt), 0) AS rewards_min,
        coalesce(max(hnt), 0) AS rewards_max,
        coalesce(sum(hnt), 0) AS rewards_total,
        coalesce(median(hnt), 0) AS rewards_median,
        coalesce(stddev_samp(hnt), 0) AS rewards_stddev
    FROM spans LEFT JOIN payouts USING (window_id)
    WHERE low IS NOT NULL AND high IS NOT NULL
    GROUP BY window_id
),
numbers AS (
    SELECT name, try_cast(value AS DOUBLE) AS number FROM vars_inventory WHERE isfinite(number)
),
network AS (
    SELECT
        (SELECT number FROM numbers WHERE name = 'securities_percent') AS securities_percent,
        (SELECT number FROM numbers WHERE name = 'consensus_percent') AS consensus_percent,
        (SELECT number FROM numbers WHERE name = 'poc_challengers_percent') AS challengers_percent,
        (SELECT count(*) FROM gateway_status WHERE online = 'online') AS hotspots_online
)
SELECT window_id, securities_percent, consensus_percent, hotspots_online,
    rewards_total / nullif(abs(length), 0) * (1 - consensus_percent - securities_percent - challengers_percent)
        / nullif(hotspots_online, 0) AS hotspot_avg_rewards,
    rewards_min, rewards_max, rewards_total, rewards_median, rewards_stddev
FROM network, spans LEFT JOIN described USING (window_id)
