-- Series-hours with clean samples received more than an hour after the hour closed.
WITH $clean_samples,
timed AS (
    SELECT instance_id, parameter_id,
           timezone('UTC', date_trunc('hour', timezone('UTC', time))) AS hour_start,
           epoch_us(received_at) - epoch_us(timezone('UTC', date_trunc('hour', timezone('UTC', time)))) - 3600000000 AS delay
    FROM clean
)
SELECT instance_id, parameter_id, hour_start, count(*) AS late_samples,
       floor(max(delay) / 1000000)::BIGINT AS max_delay_seconds
FROM timed WHERE delay > 3600000000
GROUP BY ALL
