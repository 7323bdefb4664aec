-- uses: legs_with_weather
SELECT
    weather_bucket,
    month_start,
    count(*) AS flight_count,
    avg(flown_arr_delay) AS avg_arr_delay_min,
    avg(flown_dep_delay) AS avg_dep_delay_min,
    avg(flown_on_time) AS on_time_rate,
    avg(if(flown, weather_delay, NULL)) AS avg_weather_delay_min,
    avg(precip_mm) AS avg_precip_mm,
    avg(wind_max_kmh) AS avg_wind_kmh
FROM legs_with_weather
GROUP BY ALL
