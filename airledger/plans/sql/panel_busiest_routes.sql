-- uses: legs
SELECT
    row_number() OVER (ORDER BY flight_count DESC, origin_airport, dest_airport)::INTEGER AS position,
    *
FROM (SELECT origin_airport, dest_airport, count(*) AS flight_count FROM legs GROUP BY ALL)
QUALIFY position <= 10
