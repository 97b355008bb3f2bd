SELECT r.*,
    NOT EXISTS (SELECT 1 FROM oracle_prices p WHERE p.block <= r.block) AS no_price,
    height IS NULL AS unknown_block,
    height IS NOT NULL AND floor(epoch(timestamp)) <> time AS time_mismatch
FROM rewards r LEFT JOIN blocks ON height = r.block
WHERE r.block < (SELECT min(block) FROM oracle_prices) IS NOT FALSE OR unknown_block OR time_mismatch
