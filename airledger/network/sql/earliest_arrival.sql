-- uses: legs
WITH RECURSIVE usable AS (
    SELECT month_start, origin, dest, departs, arrives FROM legs WHERE flown AND arrives IS NOT NULL
), home AS (
    SELECT origin FROM usable GROUP BY origin ORDER BY count(*) DESC, origin LIMIT 1
), landings AS (
    SELECT month_start, dest AS airport_iata, min(arrives) AS landed
    FROM usable
    JOIN home USING (origin)
    GROUP BY ALL
    UNION
    SELECT u.month_start, dest, min(arrives)
    FROM landings l
    JOIN usable u
        ON u.month_start = l.month_start AND origin = airport_iata AND departs >= landed + to_minutes(45)
    GROUP BY ALL
)
SELECT month_start, airport_iata, min(landed) AS arrival_time
FROM landings
ANTI JOIN home ON origin = airport_iata
GROUP BY ALL
