-- uses: legs
WITH bad AS (
    SELECT
        {carrier_code: carrier_code, flight_number: flight_number,
         origin_airport: origin, dest_airport: dest} AS service,
        month_start, count(*) AS n, count(*) FILTER (disrupted) AS d
    FROM legs
    WHERE flight_number IS NOT NULL
    GROUP BY ALL
    HAVING n >= 4 AND d / n > 0.5
), beginnings AS (
    SELECT b.service, b.month_start AS first_month
    FROM bad b
    ANTI JOIN bad p ON p.service = b.service AND p.month_start + to_months(1) = b.month_start
)
SELECT service.*, * EXCLUDE (service)
FROM (
    SELECT
        bad.service, first_month,
        max(month_start) AS last_month,
        count(*)::INTEGER AS month_count,
        sum(n)::BIGINT AS flight_count,
        sum(d)::BIGINT AS disrupted_flights
    FROM bad
    ASOF JOIN beginnings ON bad.service = beginnings.service AND month_start >= first_month
    GROUP BY ALL
)
