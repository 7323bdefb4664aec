-- uses: legs, stg_airports
SELECT column_name, code, count(*) AS flight_count, min(fl_date) AS first_date, max(fl_date) AS last_date
FROM (
    SELECT 'op_unique_carrier' AS column_name, carrier_code AS code, fl_date
    FROM legs ANTI JOIN carrier_names USING (carrier_code)
    UNION ALL
    SELECT 'origin', origin, fl_date FROM legs ANTI JOIN stg_airports ON iata_code = origin
    UNION ALL
    SELECT 'dest', dest, fl_date FROM legs ANTI JOIN stg_airports ON iata_code = dest
)
GROUP BY ALL
