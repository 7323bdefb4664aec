-- uses: mart_carrier_reliability
WITH ranked AS (
    SELECT
        carrier_code, month_start, on_time_rate,
        rank() OVER (PARTITION BY month_start ORDER BY on_time_rate DESC)::INTEGER AS on_time_rank
    FROM mart_carrier_reliability
    WHERE on_time_rate IS NOT NULL
)
SELECT
    r.*,
    m.on_time_rank AS previous_rank,
    m.on_time_rate AS previous_month_rate,
    y.on_time_rate AS previous_year_rate
FROM ranked r
LEFT JOIN ranked m ON m.carrier_code = r.carrier_code AND m.month_start + to_months(1) = r.month_start
LEFT JOIN ranked y ON y.carrier_code = r.carrier_code AND y.month_start + to_years(1) = r.month_start
