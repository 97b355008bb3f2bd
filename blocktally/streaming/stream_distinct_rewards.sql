WITH different AS (
    SELECT *, count(*) AS copies FROM rewards GROUP BY ALL
)
SELECT make_timestamp(time * 1000000)::DATE AS day, sum(copies)::BIGINT AS delivered, count(*) AS kept,
    sum(amount)::DECIMAL(38, 0) AS kept_amount, sum(amount::HUGEINT * (copies - 1))::DECIMAL(38, 0) AS surplus_amount
FROM different
GROUP BY day
