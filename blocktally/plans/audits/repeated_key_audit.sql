WITH keys AS (
    SELECT 'oracle_prices' AS table_name, count(*) AS size, count(DISTINCT whole) AS variants
    FROM oracle_prices whole GROUP BY block
    UNION ALL
    SELECT 'gateway_status' AS table_name, count(*) AS size, count(DISTINCT whole) AS variants
    FROM gateway_status whole GROUP BY address
    UNION ALL
    SELECT 'accounts' AS table_name, count(*) AS size, count(DISTINCT whole) AS variants
    FROM accounts whole GROUP BY address, block
    UNION ALL
    SELECT 'rewards' AS table_name, count(*) AS size, count(DISTINCT whole) AS variants
    FROM rewards whole GROUP BY block, account, gateway
)
SELECT table_name, coalesce(sum(size), 0)::BIGINT AS row_count, count(size) AS key_count,
    count(*) FILTER (size > 1) AS repeated_keys, count(*) FILTER (variants > 1) AS conflicting_keys,
    coalesce(sum(size - variants), 0)::BIGINT AS surplus_copies, coalesce(max(size), 0) AS max_rows
FROM (VALUES ('oracle_prices'), ('gateway_status'), ('accounts'), ('rewards')) audited(table_name)
LEFT JOIN keys USING (table_name)
GROUP BY table_name
