SELECT
    moment::DATE AS date_day,
    year(moment)::INTEGER AS year,
    month(moment)::INTEGER AS month,
    dayofweek(moment)::INTEGER AS day_of_week,
    strftime(moment, '%Y-%m') AS year_month
FROM (SELECT unnest(generate_series(min(fl_date), max(fl_date), to_days(1))) AS moment FROM flights)
