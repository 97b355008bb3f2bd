SELECT make_timestamp(time * 1000000)::DATE - age::INT AS window_start, location_hex AS hex, count(*) AS entries,
    sum(r.amount) / 1e8 AS amount, sum(r.amount) / 1e8 / 7 AS avg
FROM rewards r JOIN gateway_inventory ON address = gateway, range(7) ages(age)
WHERE location_hex IS NOT NULL
GROUP BY ALL
