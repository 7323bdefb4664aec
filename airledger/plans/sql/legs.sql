-- uses: stg_flights
SELECT
    *,
    op_unique_carrier AS carrier_code,
    op_carrier_fl_num AS flight_number,
    origin AS origin_airport,
    dest AS dest_airport,
    date_trunc('month', fl_date)::DATE AS month_start,
    cancelled = 0 AS flown,
    (cancelled = 1)::INTEGER AS is_cancelled,
    coalesce(cancelled = 1 OR (flown AND arr_delay > 15), false) AS disrupted,
    if(flown, dep_delay, NULL) AS flown_dep_delay,
    if(flown, arr_delay, NULL) AS flown_arr_delay,
    if(flown, is_on_time, NULL) AS flown_on_time,
    if(crs_dep_time BETWEEN 0 AND 2400 AND crs_dep_time % 100 < 60,
       fl_date + to_minutes(crs_dep_time // 100 * 60 + crs_dep_time % 100), NULL) AS departs,
    if(departs IS NOT NULL AND crs_arr_time BETWEEN 0 AND 2400 AND crs_arr_time % 100 < 60,
       fl_date + (crs_arr_time < crs_dep_time)::INTEGER
           + to_minutes(crs_arr_time // 100 * 60 + crs_arr_time % 100), NULL) AS arrives
FROM stg_flights
