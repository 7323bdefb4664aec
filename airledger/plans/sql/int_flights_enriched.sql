-- uses: stg_flights, stg_weather_daily
SELECT
    stg_flights.*,
    COLUMNS('^(temp_m.._c|precip_mm|wind_max_kmh|weather_code)$') AS 'origin_\1',
    coalesce(weather_bucket, 'unknown') AS origin_weather_bucket
FROM stg_flights
LEFT JOIN stg_weather_daily ON airport_iata = origin AND weather_date = fl_date
