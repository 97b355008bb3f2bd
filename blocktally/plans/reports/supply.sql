WITH dates AS (
    SELECT window_id, report_date AS date, timezone('UTC', report_date::TIMESTAMP) AS opening FROM report_windows
),
closes AS (
    SELECT *, (SELECT arg_max(height, (timestamp, height)) FROM blocks WHERE timestamp <= opening) AS cutoff
    FROM dates
),
peaks AS (
    SELECT window_id, max(balance) AS peak
    FROM closes JOIN accounts ON block <= cutoff AND balance > 0
    GROUP BY window_id, address
)
SELECT window_id, date, cutoff AS block, CASE WHEN cutoff IS NOT NULL THEN coalesce(sum(peak), 0) / 1e8 END AS hnt
FROM closes LEFT JOIN peaks USING (window_id)
GROUP BY window_id, date, cutoff
