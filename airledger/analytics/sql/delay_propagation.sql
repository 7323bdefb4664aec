-- uses: legs
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY journey ORDER BY crs_dep_time, origin, dest) AS nth
    FROM (
        SELECT
            (fl_date, carrier_code, flight_number) AS journey, carrier_code, crs_dep_time, origin, dest,
            max(dep_delay) AS dep_delay, max(arr_delay) AS arr_delay
        FROM legs
        WHERE flown AND flight_number IS NOT NULL AND departs IS NOT NULL
        GROUP BY ALL
    )
)
SELECT
    i.carrier_code,
    CASE
        WHEN i.arr_delay > 60 THEN 'very_late'
        WHEN i.arr_delay > 15 THEN 'late'
        WHEN i.arr_delay > 0 THEN 'on_time'
        ELSE 'early'
    END AS inbound_band,
    count(*) AS turn_count,
    avg(i.arr_delay) AS avg_inbound_delay_min,
    avg(o.dep_delay) AS avg_outbound_delay_min
FROM numbered i
JOIN numbered o ON o.journey = i.journey AND o.nth = i.nth + 1 AND o.origin = i.dest
WHERE i.arr_delay IS NOT NULL AND o.dep_delay IS NOT NULL
GROUP BY ALL
