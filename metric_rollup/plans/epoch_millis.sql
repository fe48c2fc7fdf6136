-- Each distinct sample time as whole milliseconds since the epoch.
SELECT time, epoch_ms(time) AS epoch_millis FROM (SELECT DISTINCT time FROM raw_data)
