WITH sorted AS (
    SELECT make_timestamp(time * 1000000)::DATE AS day, amount,
        CASE WHEN gateway IS NULL THEN 'no_gateway'
             WHEN gateway = '1Wh4bh' THEN 'securities'
             WHEN address IS NULL THEN 'unknown_gateway'
             WHEN location_hex IS NULL THEN 'unlocated'
             ELSE 'located' END AS category
    FROM rewards LEFT JOIN gateway_inventory ON address = gateway
)
SELECT day, category, count(*) AS entries, sum(amount)::DECIMAL(38, 0) AS amount,
    sum(amount) / nullif(sum(sum(amount)) OVER (PARTITION BY day), 0) AS share
FROM sorted
GROUP BY day, category
