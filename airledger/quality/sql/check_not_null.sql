SELECT
    unnest(list_where(
        ['year', 'month', 'op_carrier_fl_num', 'crs_dep_time', 'distance', 'source_file'],
        [year IS NULL, month IS NULL, op_carrier_fl_num IS NULL,
         crs_dep_time IS NULL, distance IS NULL, source_file IS NULL]
    )) AS column_name,
    fl_date, op_unique_carrier, op_carrier_fl_num, origin, dest
FROM flights
