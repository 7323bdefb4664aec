-- uses: legs
SELECT
    origin_airport, dest_airport,
    len(delays) AS flight_count,
    delays[ceil(len(delays) * 50 / 100)::BIGINT] AS p50_delay_min,
    delays[ceil(len(delays) * 90 / 100)::BIGINT] AS p90_delay_min,
    delays[ceil(len(delays) * 99 / 100)::BIGINT] AS p99_delay_min,
    delays[-1] AS max_delay_min
FROM (
    SELECT origin_airport, dest_airport, list(arr_delay ORDER BY arr_delay) AS delays
    FROM legs
    WHERE flown_arr_delay IS NOT NULL
    GROUP BY ALL
)
