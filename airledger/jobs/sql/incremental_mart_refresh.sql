-- uses: november_batch
WITH old_and_new AS (
    SELECT *, (year = 2024 AND month = 11) IS TRUE AS changed, NOT changed AS stays FROM flights
    UNION ALL
    SELECT *, true, true FROM november_batch
)
SELECT
    upper(trim(origin, ' ')) AS origin_airport,
    upper(trim(dest, ' ')) AS dest_airport,
    date_trunc('month', fl_date)::DATE AS month_start,
    count(*) AS flight_count,
    avg(arr_delay) FILTER (coalesce(cancelled, 0) = 0) AS avg_arr_delay_min,
    avg((arr_delay <= 15)::INTEGER) FILTER (coalesce(cancelled, 0) = 0) AS on_time_rate,
    avg(distance) AS avg_distance_miles,
    refreshed
FROM (
    SELECT *, bool_or(changed) OVER (PARTITION BY date_trunc('month', fl_date)) AS refreshed
    FROM old_and_new
)
WHERE stays
GROUP BY ALL
