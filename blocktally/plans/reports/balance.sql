WITH dates AS (
    SELECT request_id, account, generate_subscripts(end_dates, 1)::INT AS position, unnest(end_dates) AS date
    FROM balance_requests
    WHERE output_format IS NULL OR regexp_full_match(output_format, '[jJ][sS][oO][nN]|[cC][sS][vV]')
),
windows AS (
    SELECT *, timezone('UTC', (date - 1)::TIMESTAMP) AS time_low, timezone('UTC', date::TIMESTAMP) AS time_high
    FROM dates
),
spans AS (
    SELECT *,
        (SELECT arg_min(height, (timestamp, height)) FROM blocks WHERE timestamp >= time_low) AS low,
        (SELECT arg_max(height, (timestamp, height)) FROM blocks WHERE timestamp <= time_high) AS high
    FROM windows
)
SELECT request_id, position, date, low AS block,
    if(low IS NULL OR high IS NULL, NULL, greatest(max(dc_balance), 0)) AS dc,
    if(low IS NULL OR high IS NULL, NULL, greatest(max(balance), 0) / 1e8) AS hnt,
    if(low IS NULL OR high IS NULL, NULL, greatest(max(mobile_balance), 0) / 1e8) AS mobile,
    if(low IS NULL OR high IS NULL, NULL, greatest(max(iot_balance), 0) / 1e8) AS iot,
    if(low IS NULL OR high IS NULL, NULL, greatest(max(security_balance), 0) / 1e8) AS hst,
    if(low IS NULL OR high IS NULL, NULL, greatest(max(staked_balance), 0) / 1e8) AS staked_hnt
FROM spans LEFT JOIN accounts a ON address = account AND a.block > low AND a.block <= high
GROUP BY request_id, position, date, low, high
