SELECT
    fl_date,
    upper(trim(op_unique_carrier, ' ')) AS carrier_code,
    op_carrier_fl_num AS flight_number,
    upper(trim(origin, ' ')) AS origin_airport,
    upper(trim(dest, ' ')) AS dest_airport,
    count(*) AS occurrences,
    count(DISTINCT loaded_at) AS loads
FROM flights
WHERE op_carrier_fl_num IS NOT NULL
GROUP BY ALL
HAVING occurrences > 1
