-- uses: legs
WITH served AS (
    SELECT *, min(month_start) OVER (PARTITION BY carrier_code, origin_airport, dest_airport) AS since
    FROM (
        SELECT carrier_code, origin_airport, dest_airport, month_start, count(*) AS n
        FROM legs
        GROUP BY ALL
    )
)
SELECT
    carrier_code, origin_airport, dest_airport, month_start,
    if(later.n IS NULL, 'dropped', if(later.since = month_start, 'opened', 'resumed')) AS change,
    coalesce(later.n, earlier.n) AS flight_count
FROM served later
FULL JOIN (SELECT * REPLACE ((month_start + to_months(1))::DATE AS month_start) FROM served) earlier
    USING (carrier_code, origin_airport, dest_airport, month_start)
WHERE (later.n IS NULL OR earlier.n IS NULL)
    AND month_start > (SELECT min(month_start) FROM served)
    AND month_start <= (SELECT max(month_start) FROM served)
