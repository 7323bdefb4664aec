SELECT
    *,
    (epoch_us(TIMESTAMPTZ '2025-01-21 00:00:00+00') - epoch_us(max_loaded_at)) / 3.6e9 AS age_hours,
    CASE WHEN age_hours <= 24 THEN 'pass' WHEN age_hours <= 168 THEN 'warn' ELSE 'error' END AS status
FROM (
    SELECT 'flights' AS source_table, max(loaded_at) AS max_loaded_at FROM flights
    UNION ALL
    SELECT 'weather_daily', max(loaded_at) FROM weather_daily
)
