-- uses: legs
WITH RECURSIVE links AS (
    SELECT DISTINCT carrier_code, unnest([origin, dest]) AS here, unnest([dest, origin]) AS there
    FROM legs
    WHERE flown
), reach AS (
    SELECT carrier_code, here AS airport_iata, here FROM links
    UNION
    SELECT carrier_code, airport_iata, there FROM reach JOIN links USING (carrier_code, here)
)
SELECT carrier_code, airport_iata, min(here) AS network_id, count(*) AS network_size
FROM reach
GROUP BY ALL
