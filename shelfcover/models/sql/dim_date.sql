-- Calendar attributes of the dates that occur.
-- uses: silver_main
SELECT strftime(d, '%Y%m%d') AS date_key,
    d AS business_date,
    dayofweek(d)::INTEGER AS day_of_week,
    day(d)::INTEGER AS day_of_month,
    dayofyear(d)::INTEGER AS day_of_year,
    weekofyear(d)::INTEGER AS week_of_year,
    date_trunc('week', d)::DATE AS week_start_date,
    week_start_date + 6 AS week_end_date,
    month(d)::INTEGER AS month_num,
    strftime(d, '%b') AS month_name,
    day(last_day(d))::INTEGER AS days_in_month,
    coalesce(d = last_day(d), false) AS is_last_day_of_month,
    quarter(d)::INTEGER AS quarter_num,
    'Q' || quarter(d) AS quarter_name,
    year(d)::INTEGER AS year_num,
    coalesce(day(last_day(make_date(year(d), 2, 1))) = 29, false) AS is_leap_year
FROM (SELECT DISTINCT business_date AS d FROM silver_main)
