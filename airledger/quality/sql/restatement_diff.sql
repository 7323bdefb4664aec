-- uses: november_batch
SELECT *, if(old_rows = 0, 'added', if(new_rows = 0, 'removed', 'changed')) AS change
FROM (
    SELECT
        fl_date,
        upper(trim(op_unique_carrier, ' ')) AS carrier_code,
        coalesce(op_carrier_fl_num, '') AS flight_number,
        upper(trim(origin, ' ')) AS origin_airport,
        upper(trim(dest, ' ')) AS dest_airport,
        count(*) FILTER (NOT is_new) AS old_rows,
        count(*) FILTER (is_new) AS new_rows
    FROM (
        SELECT *, [dep_delay, arr_delay, cancelled, diverted, distance] AS measures
        FROM (
            SELECT *, false AS is_new FROM flights WHERE year = 2024 AND month = 11
            UNION ALL
            SELECT *, true FROM november_batch
        )
    )
    GROUP BY ALL
    HAVING list_sort(list(measures) FILTER (is_new))
        IS DISTINCT FROM list_sort(list(measures) FILTER (NOT is_new))
)
