-- uses: legs
SELECT
    d.origin AS airport_iata,
    d.fl_date,
    count(*) FILTER (l.fl_date = d.fl_date) AS flight_count,
    count(*) FILTER (l.fl_date > d.fl_date - 7) AS flights_7d,
    avg(is_cancelled) FILTER (l.fl_date > d.fl_date - 7) AS cancel_rate_7d,
    avg(flown_on_time) FILTER (l.fl_date > d.fl_date - 7) AS on_time_rate_7d,
    avg(flown_on_time) AS on_time_rate_28d
FROM (SELECT DISTINCT origin, fl_date FROM legs) d
JOIN legs l ON l.origin = d.origin AND l.fl_date BETWEEN d.fl_date - 27 AND d.fl_date
GROUP BY d.origin, d.fl_date
