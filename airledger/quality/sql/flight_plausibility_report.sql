-- uses: legs
WITH verdicts AS (
    SELECT
        carrier_code,
        month_start,
        list_bool_or([
            hhmm < 0 OR hhmm > 2400 OR hhmm % 100 >= 60
            FOR hhmm IN [crs_dep_time, dep_time, crs_arr_time, arr_time]
        ]) AS invalid_clock,
        year != year(fl_date) OR month != month(fl_date) AS filed_under_other_month,
        origin = dest OR distance <= 0 AS goes_nowhere,
        if(cancelled = 1, arr_delay IS NOT NULL, NULL) AS cancelled_with_arrival,
        if(flown AND diverted = 0, arr_delay IS NULL, NULL) AS completed_without_arrival,
        abs(carrier_delay + weather_delay + nas_delay + security_delay + late_aircraft_delay
            - arr_delay) > 1 AS causes_do_not_add_up,
        abs(taxi_out + air_time + taxi_in - actual_elapsed_time) > 1 AS phases_do_not_add_up,
        abs((arr_delay - dep_delay) - (actual_elapsed_time - crs_elapsed_time)) > 1
            AS delays_contradict_duration
    FROM legs
)
SELECT
    carrier_code,
    month_start,
    rule,
    count(*) AS tested_flights,
    count(*) FILTER (broken) AS violations,
    avg(broken::INTEGER) AS violation_rate
FROM (
    UNPIVOT verdicts ON COLUMNS(* EXCLUDE (carrier_code, month_start)) INTO NAME rule VALUE broken
)
GROUP BY ALL
HAVING violations > 0
