-- uses: legs_with_weather
SELECT
    airport_iata,
    count(*) AS observations,
    if(count(DISTINCT arr_delay) > 1 AND count(DISTINCT precip_mm) > 1,
       corr(arr_delay, precip_mm), NULL) AS precip_correlation,
    if(count(DISTINCT arr_delay) > 1 AND count(DISTINCT wind_max_kmh) > 1,
       corr(arr_delay, wind_max_kmh), NULL) AS wind_correlation
FROM legs_with_weather
WHERE airport_iata IS NOT NULL AND flown_arr_delay IS NOT NULL
GROUP BY ALL
