-- Daily quality scorecard per series over the clean samples.
WITH $clean_samples,
checked AS (
    SELECT c.*, p.parameter_id IS NOT NULL AS known,
           NOT isnan(c.value) AND (c.value < p.min_value OR (p.max_value IS NOT NULL AND c.value > p.max_value)) AS outside,
           epoch_us(c.received_at) - epoch_us(timezone('UTC', date_trunc('hour', timezone('UTC', c.time)))) - 3600000000 > 3600000000 AS late
    FROM clean c LEFT JOIN parameters p USING (parameter_id)
)
SELECT instance_id, parameter_id, timezone('UTC', date_trunc('day', timezone('UTC', time))) AS day_start,
       count(*) AS samples, count(DISTINCT date_trunc('minute', time)) AS filled_minutes,
       count(DISTINCT date_trunc('minute', time)) / 1440.0 AS coverage,
       sum(CASE WHEN isnan(value) THEN 1 ELSE 0 END)::BIGINT AS nan_samples,
       CASE WHEN bool_or(known) THEN sum(CASE WHEN outside THEN 1 ELSE 0 END)::BIGINT END AS out_of_range,
       sum(CASE WHEN late THEN 1 ELSE 0 END)::BIGINT AS late_samples
FROM checked GROUP BY ALL
