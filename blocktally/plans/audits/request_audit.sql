WITH requests AS (
    SELECT 'account_rewards' AS report, request_id, output_format, account IN (SELECT account FROM rewards) AS is_known,
        [{low: least(start_date, end_date), high: greatest(start_date, end_date)}] AS windows
    FROM reward_requests
    UNION ALL
    SELECT 'balance', request_id, output_format, account IN (SELECT address FROM accounts),
        [{low: end_date - 1, high: end_date} FOR end_date IN end_dates]
    FROM balance_requests
)
SELECT report, request_id, 'unknown_format' AS reason FROM requests
WHERE NOT regexp_full_match(output_format, '[jJ][sS][oO][nN]|[cC][sS][vV]')
UNION ALL
SELECT report, request_id, 'unknown_wallet' FROM requests WHERE NOT is_known
UNION ALL
SELECT report, request_id, 'no_dates' FROM requests WHERE len(windows) = 0
UNION ALL
SELECT DISTINCT report, request_id, 'outside_ledger'
FROM (SELECT report, request_id, unnest(windows, recursive := true) FROM requests)
WHERE (low <= (SELECT timezone('UTC', max(timestamp)) FROM blocks)
    AND high >= (SELECT timezone('UTC', min(timestamp)) FROM blocks)) IS NOT TRUE
