-- uses: legs_with_weather
SELECT
    fl_date, year, month, carrier_code, flight_number, origin_airport, dest_airport,
    dep_delay, arr_delay, cancelled, diverted, distance, is_on_time,
    carrier_delay, weather_delay, nas_delay, security_delay, late_aircraft_delay,
    COLUMNS('^(temp_max_c|precip_mm|wind_max_kmh|weather_bucket)$') AS 'origin_\1'
FROM legs_with_weather
