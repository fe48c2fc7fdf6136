-- Each UTC month holding samples with its number of days.
SELECT timezone('UTC', month_start) AS month_start, day(last_day(month_start))::INTEGER AS days
FROM (SELECT DISTINCT date_trunc('month', timezone('UTC', time)) AS month_start FROM raw_data)
