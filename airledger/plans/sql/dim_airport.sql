-- uses: legs, stg_airports
SELECT * REPLACE (coalesce(airport_name, iata_code) AS airport_name, is_hub IS TRUE AS is_hub)
FROM (SELECT DISTINCT unnest([origin, dest]) AS iata_code FROM legs)
LEFT JOIN stg_airports USING (iata_code)
