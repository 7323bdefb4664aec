-- uses: legs, worst_weather
SELECT
    coalesce(o.bucket, 'unknown') AS origin_bucket,
    coalesce(d.bucket, 'unknown') AS dest_bucket,
    count(*) AS flight_count,
    avg(is_cancelled) AS cancel_rate,
    avg((diverted = 1)::INTEGER) AS divert_rate,
    avg(flown_arr_delay) AS avg_arr_delay_min,
    avg(flown_on_time) AS on_time_rate
FROM legs
LEFT JOIN worst_weather o ON o.airport_iata = origin AND o.weather_date = fl_date
LEFT JOIN worst_weather d ON d.airport_iata = dest AND d.weather_date = fl_date
GROUP BY ALL
