-- Each distinct sample time with the UTC start of its minute, hour, day, week, month and year.
SELECT time,
       timezone('UTC', date_trunc('minute', timezone('UTC', time))) AS minute_start,
       timezone('UTC', date_trunc('hour', timezone('UTC', time))) AS hour_start,
       timezone('UTC', date_trunc('day', timezone('UTC', time))) AS day_start,
       timezone('UTC', date_trunc('week', timezone('UTC', time))) AS week_start,
       timezone('UTC', date_trunc('month', timezone('UTC', time))) AS month_start,
       timezone('UTC', date_trunc('year', timezone('UTC', time))) AS year_start
FROM (SELECT DISTINCT time FROM raw_data)
