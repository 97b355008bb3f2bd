WITH payouts AS (
    SELECT block, sum(amount) AS total, coalesce(sum(amount) FILTER (gateway = '1Wh4bh'), 0) AS securities
    FROM rewards GROUP BY block
),
shares AS (
    SELECT *, sum(securities) OVER (ORDER BY block) / nullif(sum(total) OVER (ORDER BY block), 0) AS running_share,
        (SELECT try_cast(value AS DOUBLE) AS number FROM vars_inventory
         WHERE name = 'securities_percent' AND isfinite(number)) AS configured_share
    FROM payouts
)
SELECT block, total::DECIMAL(38, 0) AS total, securities::DECIMAL(38, 0) AS securities, running_share,
    configured_share, abs(running_share - configured_share) > 0.01 AS off_target
FROM shares
