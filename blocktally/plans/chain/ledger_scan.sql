WITH cells AS (
    SELECT 'blocks' AS table_name, *
    FROM (SELECT height::VARCHAR AS height, epoch_us(timestamp)::VARCHAR AS timestamp FROM blocks)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'accounts' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM accounts)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'rewards' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM rewards)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'oracle_prices' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM oracle_prices)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'gateway_inventory' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM gateway_inventory)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'gateway_status' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM gateway_status)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'locations' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM locations)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'vars_inventory' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM vars_inventory)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
)
SELECT c.table_name, c.column_name, count(cells.table_name) AS row_count, row_count - count(cell) AS null_count,
    count(DISTINCT cell) AS distinct_count,
    coalesce(sum(if(data_type = 'VARCHAR', strlen(cell), try_cast(cell AS BIGINT))), 0)::DECIMAL(38, 0) AS checksum
FROM information_schema.columns c LEFT JOIN cells USING (table_name, column_name)
WHERE c.table_name IN (
    'blocks', 'accounts', 'rewards', 'oracle_prices',
    'gateway_inventory', 'gateway_status', 'locations', 'vars_inventory'
)
GROUP BY c.table_name, c.column_name
