-- uses: legs
WITH RECURSIVE routes AS (
    SELECT origin, dest, min(distance) AS miles, count(*) AS n
    FROM legs
    WHERE flown AND distance > 0
    GROUP BY ALL
), nodes AS (
    SELECT DISTINCT unnest([origin, dest]) AS airport_iata FROM routes
), walks AS (
    (SELECT origin AS airport_iata, 0 AS steps, 0::DOUBLE AS length
     FROM routes GROUP BY origin ORDER BY sum(n) DESC, origin LIMIT 1)
    UNION ALL
    SELECT dest, steps + 1, min(length + miles)
    FROM walks
    JOIN routes ON origin = airport_iata
    WHERE steps < (SELECT count(*) FROM nodes)
    GROUP BY dest, steps
)
SELECT airport_iata, min(steps) AS min_legs, min(length) AS min_miles
FROM nodes
LEFT JOIN walks USING (airport_iata)
GROUP BY ALL
