SELECT gateway, count(*) AS entries, min(block) AS first_block, max(block) AS last_block,
    sum(r.amount)::DECIMAL(38, 0) AS amount, sum(r.amount) / 1e8 AS hnt,
    rank() OVER (ORDER BY sum(r.amount) DESC) AS earnings_rank
FROM rewards r
WHERE gateway IS NOT NULL
GROUP BY gateway
