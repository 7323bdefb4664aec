-- uses: legs_with_weather
SELECT carrier_code, observations, intercept, minutes_per_mm, minutes_per_kmh, r_squared
FROM (
    SELECT
        carrier_code,
        count(*) AS observations,
        corr(precip_mm, wind_max_kmh) AS rain_wind,
        corr(precip_mm, arr_delay) AS rain_delay,
        corr(wind_max_kmh, arr_delay) AS wind_delay,
        if(observations >= 30 AND isfinite(rain_delay + wind_delay) AND abs(rain_wind) < 1 - 1e-10,
           1 - rain_wind ^ 2, NULL) AS independence,
        (rain_delay - wind_delay * rain_wind) / independence AS rain_weight,
        (wind_delay - rain_delay * rain_wind) / independence AS wind_weight,
        rain_weight * stddev(arr_delay) / stddev(precip_mm) AS minutes_per_mm,
        wind_weight * stddev(arr_delay) / stddev(wind_max_kmh) AS minutes_per_kmh,
        avg(arr_delay) - minutes_per_mm * avg(precip_mm) - minutes_per_kmh * avg(wind_max_kmh)
            AS intercept,
        rain_weight * rain_delay + wind_weight * wind_delay AS r_squared
    FROM legs_with_weather
    WHERE airport_iata IS NOT NULL AND flown_arr_delay IS NOT NULL
    GROUP BY carrier_code
)
