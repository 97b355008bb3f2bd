WITH requests AS (
    SELECT request_id, account,
        timezone('UTC', least(start_date, end_date)::TIMESTAMP) AS time_low,
        timezone('UTC', greatest(start_date, end_date)::TIMESTAMP) AS time_high
    FROM reward_requests
    WHERE output_format IS NULL OR regexp_full_match(output_format, '[jJ][sS][oO][nN]|[cC][sS][vV]')
),
spans AS (
    SELECT *,
        (SELECT arg_min(height, (timestamp, height)) FROM blocks WHERE timestamp >= time_low) AS low,
        (SELECT arg_max(height, (timestamp, height)) FROM blocks WHERE timestamp <= time_high) AS high
    FROM requests
),
lines AS (
    SELECT account, r.block, make_timestamp(time * 1000000) AS timestamp, transaction_hash,
        CASE WHEN gateway = '1Wh4bh' THEN 'securities' ELSE 'validator' END AS reward_type,
        nullif(gateway, '1Wh4bh') AS validator,
        amount / 1e8 AS hnt, price / 1e8 AS usd_oracle_price, hnt * usd_oracle_price AS usd_amount
    FROM rewards r
    ASOF LEFT JOIN (SELECT DISTINCT block FROM oracle_prices) latest ON r.block >= latest.block
    LEFT JOIN oracle_prices p ON p.block = latest.block
)
SELECT request_id, block, timestamp, reward_type, transaction_hash, validator, hnt, usd_oracle_price, usd_amount
FROM spans JOIN lines ON lines.account = spans.account AND block BETWEEN low AND high
