SELECT gateway, make_timestamp(time * 1000000)::DATE AS day, count(*) AS entries,
    sum(amount)::DECIMAL(38, 0) AS amount, max(block) AS last_block
FROM rewards
WHERE gateway IS NOT NULL
GROUP BY gateway, day
