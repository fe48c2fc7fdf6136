-- Runs of missing minutes between consecutive clean samples of a series.
WITH $clean_samples,
minutes AS (SELECT DISTINCT instance_id, parameter_id, date_trunc('minute', time) AS minute FROM clean),
paired AS (
    SELECT *, lag(minute) OVER (PARTITION BY instance_id, parameter_id ORDER BY minute) AS prev FROM minutes
)
SELECT instance_id, parameter_id, prev + INTERVAL 1 MINUTE AS gap_start, minute AS gap_end,
       ((epoch(minute) - epoch(prev)) / 60 - 1)::BIGINT AS missing_minutes
FROM paired WHERE prev IS NOT NULL AND (epoch(minute) - epoch(prev)) / 60 - 1 >= 1
