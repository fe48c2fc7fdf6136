-- Rows an incremental refresh would write per tier, and how many are keys not stored yet.
WITH $clean_samples, $owners, $hourly_rows, $refresh_chain,
written AS (
    SELECT * FROM tier_hour UNION ALL SELECT * FROM new_day UNION ALL SELECT * FROM new_week
    UNION ALL SELECT * FROM new_month UNION ALL SELECT * FROM new_year
),
flagged AS (
    SELECT w.time_period, EXISTS (
        SELECT 1 FROM aggregated_data s
        WHERE s.project_id = w.project_id AND s.instance_id = w.instance_id AND s.parameter_id = w.parameter_id
          AND s.time_period = w.time_period AND s.time = w.time) AS was_stored
    FROM written w
),
counts AS (
    SELECT time_period, count(*) AS rows, count(*) FILTER (WHERE NOT was_stored) AS new_rows
    FROM flagged GROUP BY time_period
),
cutoffs(time_period, cutoff) AS (VALUES $cutoff_rows)
SELECT c.time_period, c.cutoff, coalesce(n.rows, 0)::BIGINT AS rows, coalesce(n.new_rows, 0)::BIGINT AS new_rows
FROM cutoffs c LEFT JOIN counts n USING (time_period)
