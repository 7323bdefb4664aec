-- uses: legs_with_weather
SELECT weather_bucket, count(*) AS flight_count, avg(flown_arr_delay) AS avg_arr_delay_min
FROM legs_with_weather
WHERE year(fl_date) = 2024
GROUP BY ALL
