-- uses: legs
SELECT
    origin_airport, dest_airport, month_start,
    sum(n)::BIGINT AS flight_count,
    count(*) AS carrier_count,
    first(carrier_code ORDER BY n DESC, carrier_code) AS top_carrier,
    max(share) AS top_share,
    sum(share * share) AS concentration
FROM (
    SELECT *, n / sum(n) OVER (PARTITION BY origin_airport, dest_airport, month_start) AS share
    FROM (
        SELECT origin_airport, dest_airport, month_start, carrier_code, count(*) AS n
        FROM legs
        GROUP BY ALL
    )
)
GROUP BY ALL
