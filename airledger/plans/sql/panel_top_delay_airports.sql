-- uses: legs
SELECT row_number() OVER (ORDER BY avg_dep_delay_min DESC, airport_iata)::INTEGER AS position, *
FROM (
    SELECT origin AS airport_iata, count(*) AS flight_count, avg(flown_dep_delay) AS avg_dep_delay_min
    FROM legs
    GROUP BY ALL
)
WHERE avg_dep_delay_min IS NOT NULL
QUALIFY position <= 10
