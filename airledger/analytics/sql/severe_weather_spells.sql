-- uses: legs, worst_weather
WITH spells AS (
    SELECT airport_iata, min(weather_date) AS spell_start, max(weather_date) AS spell_end
    FROM (
        SELECT *, row_number() OVER (PARTITION BY airport_iata ORDER BY weather_date)::INTEGER AS nth
        FROM worst_weather
        WHERE bucket = 'severe'
    )
    GROUP BY airport_iata, weather_date - nth
)
SELECT
    spells.*,
    (spell_end - spell_start + 1)::INTEGER AS spell_days,
    count(*) FILTER (fl_date <= spell_end) AS flight_count,
    count(*) FILTER (fl_date <= spell_end AND cancelled = 1) AS cancelled_flights,
    avg(flown_dep_delay) FILTER (fl_date <= spell_end) AS avg_dep_delay_min,
    avg(flown_dep_delay) FILTER (fl_date > spell_end) AS next_day_dep_delay_min
FROM spells
LEFT JOIN legs ON origin = airport_iata AND fl_date BETWEEN spell_start AND spell_end + 1
GROUP BY airport_iata, spell_start, spell_end
