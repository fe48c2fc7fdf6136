-- Each distinct sample time with its UTC calendar fields.
SELECT time,
       hour(timezone('UTC', time))::INTEGER AS hour,
       dayofyear(timezone('UTC', time))::INTEGER AS day_of_year,
       isodow(timezone('UTC', time))::INTEGER AS day_of_week,
       month(timezone('UTC', time))::INTEGER AS month,
       year(timezone('UTC', time))::INTEGER AS year
FROM (SELECT DISTINCT time FROM raw_data)
