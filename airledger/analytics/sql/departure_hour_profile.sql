-- uses: legs
SELECT
    origin AS airport_iata,
    dayofweek(fl_date)::INTEGER AS day_of_week,
    if(departs IS NULL, -1, least(crs_dep_time // 100, 23)) AS dep_hour,
    count(*) AS flight_count,
    avg(is_cancelled) AS cancel_rate,
    avg(flown_dep_delay) AS avg_dep_delay_min,
    avg(taxi_out) FILTER (flown) AS avg_taxi_out_min
FROM legs
GROUP BY ALL
