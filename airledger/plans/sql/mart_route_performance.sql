-- uses: legs
SELECT
    origin_airport,
    dest_airport,
    month_start,
    count(*) AS flight_count,
    avg(flown_arr_delay) AS avg_arr_delay_min,
    avg(flown_on_time) AS on_time_rate,
    avg(distance) AS avg_distance_miles
FROM legs
GROUP BY ALL
