-- Each UTC date of the samples with its week of month (Monday start, the 1st in week 1).
SELECT date, (floor((day(date) - 1 + isodow(date_trunc('month', date)) - 1) / 7) + 1)::INTEGER AS week_of_month
FROM (SELECT DISTINCT CAST(timezone('UTC', time) AS DATE) AS date FROM raw_data)
