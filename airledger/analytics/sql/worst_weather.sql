-- uses: stg_weather_daily
SELECT
    airport_iata, weather_date,
    arg_max(weather_bucket, list_position(['fair', 'adverse', 'severe'], weather_bucket)) AS bucket
FROM stg_weather_daily
GROUP BY ALL
