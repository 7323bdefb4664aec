-- uses: mart_carrier_reliability
SELECT
    row_number() OVER (ORDER BY on_time_rate DESC NULLS LAST, carrier_code)::INTEGER AS position,
    carrier_code, month_start, on_time_rate, cancel_rate
FROM mart_carrier_reliability
WHERE month_start = DATE '2024-07-01'
