SELECT
    date_trunc('month', fl_date)::DATE AS month_start,
    column_name,
    count(*) AS row_count,
    count(*) - count(measure) AS null_count,
    count(DISTINCT measure) AS distinct_count,
    min(measure) AS min_value,
    max(measure) AS max_value,
    avg(measure) AS mean_value
FROM flights UNPIVOT INCLUDE NULLS (
    measure FOR column_name IN (
        COLUMNS('^(cancelled|diverted|distance|taxi_.*|.*elapsed_time|air_time|.*_delay)$')
    )
)
GROUP BY ALL
