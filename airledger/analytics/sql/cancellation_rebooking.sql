-- uses: stg_flights
WITH timed AS (
    SELECT *, (fl_date - DATE '1970-01-01') * 1440 + crs_dep_time // 100 * 60 + crs_dep_time % 100 AS moment
    FROM stg_flights
    WHERE crs_dep_time BETWEEN 0 AND 2400 AND crs_dep_time % 100 < 60
)
SELECT fl_date, op_unique_carrier AS carrier_code, op_carrier_fl_num AS flight_number,
    origin AS origin_airport, dest AS dest_airport, crs_dep_time, wait_min, next_carrier, own_wait_min
FROM timed c, LATERAL (
    SELECT min(a.moment) - c.moment AS wait_min,
        min({'moment': a.moment, 'carrier': a.op_unique_carrier}).carrier AS next_carrier,
        min(if(a.op_unique_carrier = c.op_unique_carrier, a.moment, NULL)) - c.moment AS own_wait_min
    FROM timed a
    WHERE a.origin = c.origin AND a.dest = c.dest AND a.moment > c.moment
        AND a.cancelled = 0 AND a.diverted = 0
)
WHERE cancelled = 1
