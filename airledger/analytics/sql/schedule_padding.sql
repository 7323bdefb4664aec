-- uses: legs
WITH timed AS (
    SELECT
        *,
        count(*) OVER (PARTITION BY origin, dest) AS of_route,
        count(*) OVER (PARTITION BY origin, dest ORDER BY actual_elapsed_time) AS as_quick
    FROM legs
    WHERE flown AND diverted = 0 AND crs_elapsed_time > 0 AND actual_elapsed_time > 0
)
SELECT
    carrier_code,
    month_start,
    count(*) AS flight_count,
    avg(crs_elapsed_time) AS avg_scheduled_min,
    avg(crs_elapsed_time - unimpeded) AS avg_padding_min,
    avg((actual_elapsed_time <= crs_elapsed_time)::INTEGER) AS within_schedule_rate
FROM timed
JOIN (
    SELECT origin, dest, min(actual_elapsed_time) AS unimpeded
    FROM timed
    WHERE as_quick * 10 >= of_route
    GROUP BY ALL
) USING (origin, dest)
GROUP BY ALL
