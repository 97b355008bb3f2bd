WITH days AS (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day
    FROM (SELECT timezone('UTC', timestamp)::DATE AS day FROM blocks)
),
added AS (
    SELECT g.*, timezone('UTC', timestamp)::DATE AS day
    FROM (FROM gateway_inventory WHERE first_block IS NOT NULL) g ASOF JOIN blocks ON first_block >= height
),
totals AS (
    SELECT days.day, count(address) AS total_hotspots, count(DISTINCT location_hex) AS total_hexes,
        count(DISTINCT owner) AS total_owners
    FROM days LEFT JOIN added ON added.day <= days.day
    GROUP BY days.day
)
SELECT day,
    total_hotspots - lag(total_hotspots, 1, 0) OVER (ORDER BY day) AS new_hotspots,
    total_hexes - lag(total_hexes, 1, 0) OVER (ORDER BY day) AS new_hexes,
    total_owners - lag(total_owners, 1, 0) OVER (ORDER BY day) AS new_owners,
    total_hotspots, total_hexes, total_owners
FROM totals
