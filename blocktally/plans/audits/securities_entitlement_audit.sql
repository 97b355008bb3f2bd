WITH holdings AS (
    SELECT DISTINCT address, block AS since, security_balance AS held FROM accounts WHERE security_balance IS NOT NULL
),
payments AS (
    SELECT account, date_trunc('month', make_timestamp(time * 1000000))::DATE AS month, amount,
        coalesce(held, 0) AS held
    FROM rewards ASOF LEFT JOIN holdings ON account = address AND block >= since
    WHERE gateway = '1Wh4bh'
)
SELECT account, month, count(*) AS entries, sum(amount) / 1e8 AS hnt, count(*) FILTER (held <= 0) AS unbacked_entries,
    coalesce(sum(amount) FILTER (held <= 0), 0) / 1e8 AS unbacked_hnt,
    sum(amount / held) FILTER (held > 0) AS hnt_per_hst
FROM payments
GROUP BY account, month
