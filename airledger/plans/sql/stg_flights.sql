SELECT
    * EXCLUDE (source_file, loaded_at) REPLACE (
        upper(trim(op_unique_carrier, ' ')) AS op_unique_carrier,
        upper(trim(origin, ' ')) AS origin,
        upper(trim(dest, ' ')) AS dest,
        coalesce(cancelled, 0) AS cancelled,
        coalesce(diverted, 0) AS diverted
    ),
    if(cancelled = 1, NULL, (arr_delay <= 15)::INTEGER) AS is_on_time
FROM flights
WHERE COLUMNS(['fl_date', 'op_unique_carrier', 'origin', 'dest']) IS NOT NULL
