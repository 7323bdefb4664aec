-- uses: legs
SELECT
    carrier_code, month_start,
    count(*) AS flight_count,
    count(*) FILTER (arr_delay > 15) AS late_flights,
    sum(expectation) AS expected_late_flights,
    late_flights / nullif(expected_late_flights, 0) AS late_ratio
FROM (
    SELECT *, avg(1 - is_on_time) OVER (PARTITION BY origin, dest, month_start) AS expectation
    FROM legs
    WHERE flown_arr_delay IS NOT NULL
)
GROUP BY carrier_code, month_start
