-- uses: stg_flights
WITH sides AS (
    SELECT op_unique_carrier AS carrier_code, origin AS airport_iata, is_on_time, is_earlier,
        (date_trunc('month', fl_date) + to_months(is_earlier::INTEGER))::DATE AS month_start
    FROM stg_flights, (VALUES (true), (false)) roles(is_earlier)
    WHERE cancelled = 0 AND arr_delay IS NOT NULL
),
compared AS (
    SELECT carrier_code, month_start, airport_iata,
        count(*) FILTER (is_earlier) AS previous_flights,
        count(*) FILTER (NOT is_earlier) AS flight_count,
        coalesce(avg(is_on_time) FILTER (is_earlier), avg(is_on_time)) AS r0,
        coalesce(avg(is_on_time) FILTER (NOT is_earlier), avg(is_on_time)) AS r1
    FROM sides
    GROUP BY ALL
)
SELECT carrier_code, month_start, airport_iata, previous_flights, flight_count,
    (r1 - r0) * (w0 + w1) / 2 AS rate_effect, (w1 - w0) * (r0 + r1) / 2 AS mix_effect
FROM (
    SELECT *, previous_flights / nullif(sum(previous_flights) OVER carrier_month, 0) AS w0,
        flight_count / nullif(sum(flight_count) OVER carrier_month, 0) AS w1
    FROM compared
    WINDOW carrier_month AS (PARTITION BY carrier_code, month_start)
)
WHERE w0 IS NOT NULL AND w1 IS NOT NULL
