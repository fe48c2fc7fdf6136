-- Stored parents whose sum, max or min disagree with their stored children (relative 1e-9).
WITH pairs(parent, child, unit) AS (VALUES ('1d', '1h', 'day'), ('1w', '1d', 'week'), ('1M', '1d', 'month'), ('1Y', '1M', 'year')),
kids AS (
    SELECT p.parent, a.project_id, a.instance_id, a.parameter_id,
           timezone('UTC', date_trunc(p.unit, timezone('UTC', a.time))) AS time,
           count(*) AS child_rows, sum(a.sum_value) AS child_sum,
           CASE WHEN bool_or(isnan(a.max_value)) THEN 'NaN'::DOUBLE ELSE max(a.max_value) END AS child_max,
           CASE WHEN bool_or(isnan(a.max_value)) OR bool_and(isnan(a.min_value)) THEN 'NaN'::DOUBLE
                ELSE min(a.min_value) FILTER (WHERE NOT isnan(a.min_value)) END AS child_min
    FROM aggregated_data a JOIN pairs p ON a.time_period = p.child
    GROUP BY ALL
),
joined AS (
    SELECT s.project_id, s.instance_id, s.parameter_id, s.time_period, s.time, k.child_rows,
           s.sum_value, k.child_sum, s.max_value, k.child_max, s.min_value, k.child_min
    FROM aggregated_data s JOIN kids k
      ON s.time_period = k.parent AND s.project_id = k.project_id AND s.instance_id = k.instance_id
     AND s.parameter_id = k.parameter_id AND s.time = k.time
)
SELECT * FROM joined
WHERE NOT (
    (sum_value IS NOT DISTINCT FROM child_sum OR coalesce(isfinite(sum_value) AND isfinite(child_sum) AND abs(sum_value - child_sum) <= 1e-9 * greatest(abs(sum_value), abs(child_sum)), false))
AND (max_value IS NOT DISTINCT FROM child_max OR coalesce(isfinite(max_value) AND isfinite(child_max) AND abs(max_value - child_max) <= 1e-9 * greatest(abs(max_value), abs(child_max)), false))
AND (min_value IS NOT DISTINCT FROM child_min OR coalesce(isfinite(min_value) AND isfinite(child_min) AND abs(min_value - child_min) <= 1e-9 * greatest(abs(min_value), abs(child_min)), false))
)
