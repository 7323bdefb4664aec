-- uses: legs
SELECT
    origin AS airport_iata,
    nearby_departures,
    count(*) AS flight_count,
    avg(taxi_out) AS avg_taxi_out_min,
    avg(dep_delay) AS avg_dep_delay_min
FROM (
    SELECT *, count(*) OVER (
        PARTITION BY origin ORDER BY departs
        RANGE BETWEEN to_minutes(30) PRECEDING AND to_minutes(30) FOLLOWING
    ) - 1 AS nearby_departures
    FROM legs
    WHERE flown AND departs IS NOT NULL
)
GROUP BY ALL
