SELECT
    * EXCLUDE (loaded_at) REPLACE (
        upper(trim(airport_iata, ' ')) AS airport_iata,
        coalesce(precip_mm, 0) AS precip_mm,
        coalesce(wind_max_kmh, 0) AS wind_max_kmh
    ),
    if(precip_mm >= 10 OR wind_max_kmh >= 40, 'severe',
       if(precip_mm >= 1 OR wind_max_kmh >= 25, 'adverse', 'fair')) AS weather_bucket
FROM weather_daily
