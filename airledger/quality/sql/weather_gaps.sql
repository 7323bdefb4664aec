-- uses: legs, stg_airports, stg_weather_daily
WITH hub_days AS (
    SELECT DISTINCT
        iata_code AS airport_iata,
        unnest((SELECT generate_series(min(fl_date), max(fl_date), to_days(1)) FROM legs))::DATE
            AS weather_date
    FROM stg_airports
    WHERE is_hub
), missing AS (
    SELECT *, row_number() OVER (PARTITION BY airport_iata ORDER BY weather_date)::INTEGER AS nth
    FROM hub_days
    ANTI JOIN stg_weather_daily USING (airport_iata, weather_date)
)
SELECT
    airport_iata,
    min(weather_date) AS gap_start,
    max(weather_date) AS gap_end,
    count(DISTINCT weather_date)::INTEGER AS gap_days,
    count(fl_date) AS flight_count
FROM missing
LEFT JOIN legs ON origin = airport_iata AND fl_date = weather_date
GROUP BY airport_iata, weather_date - nth
