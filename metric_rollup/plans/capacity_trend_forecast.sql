-- Least-squares trend of each series' daily maximum and days left to the parameter's limit.
WITH $clean_samples,
daily AS (
    SELECT c.instance_id, c.parameter_id, CAST(timezone('UTC', c.time) AS DATE) AS day, max(c.value) AS y,
           any_value(p.max_value) AS lim
    FROM clean c JOIN parameters p USING (parameter_id)
    WHERE NOT isnan(c.value) GROUP BY c.instance_id, c.parameter_id, day
),
points AS (
    SELECT *, (day - min(day) OVER (PARTITION BY instance_id, parameter_id))::DOUBLE AS t FROM daily
),
sums AS (
    SELECT instance_id, parameter_id, count(*) AS days, sum(t) AS st, sum(y) AS sy, sum(t * t) AS stt,
           sum(t * y) AS sty, max(t) AS t_last, any_value(lim) AS lim
    FROM points GROUP BY ALL HAVING count(*) >= 7
),
fit AS (
    SELECT *, (days * sty - st * sy) / (days * stt - st * st) AS slope FROM sums
),
levels AS (SELECT *, (sy - slope * st) / days + slope * t_last AS level FROM fit)
SELECT instance_id, parameter_id, days, slope, level,
       CASE WHEN slope > 0 AND lim IS NOT NULL THEN (lim - level) / slope END AS days_to_limit
FROM levels
