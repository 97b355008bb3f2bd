WITH monthly AS (
    SELECT gateway AS address, date_trunc('month', make_timestamp(time * 1000000))::DATE AS month, sum(amount) AS units
    FROM rewards GROUP BY ALL
)
SELECT month, address, short_country AS country, short_state AS state, short_city AS city,
    row_number() OVER (PARTITION BY month, country, state, city ORDER BY units DESC, address)::INT AS position,
    name, units / 1e8 AS hnt
FROM monthly JOIN gateway_inventory USING (address) JOIN locations USING (location)
WHERE short_city IS NOT NULL
QUALIFY position <= 5
