-- uses: legs, stg_weather_daily
SELECT * REPLACE (coalesce(weather_bucket, 'unknown') AS weather_bucket)
FROM legs
LEFT JOIN stg_weather_daily ON airport_iata = origin AND weather_date = fl_date
