WITH weekly AS (
    SELECT gateway, date_trunc('week', make_timestamp(time * 1000000))::DATE AS week, sum(amount) AS amount
    FROM rewards WHERE gateway <> '1Wh4bh' AND amount > 0 GROUP BY ALL
),
earlier AS (
    SELECT gateway, week + 7 AS week, amount AS before FROM weekly
),
starts AS (
    SELECT gateway, min(week) AS first_week FROM weekly GROUP BY gateway
),
steps AS (
    SELECT *, coalesce(week + 7 <= (SELECT timezone('UTC', max(timestamp)) FROM blocks), false) AS complete
    FROM weekly FULL JOIN earlier USING (gateway, week) JOIN starts USING (gateway)
)
SELECT week,
    CASE WHEN NOT complete AND coalesce(amount, 0) < before THEN 'pending'
        WHEN amount IS NULL THEN 'stopped' WHEN week = first_week THEN 'started' WHEN before IS NULL THEN 'resumed'
        WHEN amount > before THEN 'grew' WHEN amount < before THEN 'shrank' ELSE 'level' END AS cause,
    count(*) AS gateways, sum(coalesce(amount, 0) - coalesce(before, 0)) / 1e8 AS hnt_change, complete
FROM steps
WHERE week <= (SELECT max(week) FROM weekly)
GROUP BY ALL
