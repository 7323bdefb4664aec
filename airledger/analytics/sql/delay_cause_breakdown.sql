-- uses: legs
SELECT
    *,
    delay_minutes / nullif(sum(delay_minutes) OVER (PARTITION BY carrier_code, month_start), 0)
        AS minutes_share
FROM (
    SELECT
        carrier_code, month_start, cause,
        count(*) FILTER (minutes > 0) AS affected_flights,
        sum(greatest(minutes, 0)) AS delay_minutes
    FROM (
        SELECT
            carrier_code, month_start,
            unnest(['carrier', 'weather', 'nas', 'security', 'late_aircraft']) AS cause,
            unnest([carrier_delay, weather_delay, nas_delay, security_delay, late_aircraft_delay])
                AS minutes
        FROM legs
        WHERE flown
    )
    GROUP BY ALL
)
