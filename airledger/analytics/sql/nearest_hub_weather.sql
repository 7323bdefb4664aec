-- uses: legs, worst_weather
WITH places AS (
    SELECT DISTINCT ON (code)
        upper(trim(iata_code, ' ')) AS code, radians(latitude) AS lat, radians(longitude) AS lon, is_hub
    FROM airports
    ORDER BY code, iata_code
), nearest AS (
    SELECT code, (
        SELECT min({km: km, hub: h.code})
        FROM (
            SELECT code, 2 * 6371 * asin(sqrt(least(
                sin((lat - p.lat) / 2) ^ 2 + cos(lat) * cos(p.lat) * sin((lon - p.lon) / 2) ^ 2, 1
            ))) AS km
            FROM places
            WHERE is_hub
        ) h
        WHERE km <= 500
    ) AS best
    FROM places p
    WHERE NOT is_hub
)
SELECT
    code AS airport_iata,
    best.hub AS hub_iata,
    best.km AS distance_km,
    count(fl_date) AS flight_count,
    count(bucket) AS covered_flights,
    count(*) FILTER (bucket = 'severe') AS severe_flights
FROM nearest
LEFT JOIN legs ON origin = code
LEFT JOIN worst_weather w ON w.airport_iata = best.hub AND weather_date = fl_date
GROUP BY ALL
