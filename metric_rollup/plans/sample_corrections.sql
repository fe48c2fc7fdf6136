-- Keys delivered in two or more versions, with the winning value.
WITH versions AS (
    SELECT instance_id, parameter_id, time_period, time, value, received_at, count(*) AS n
    FROM raw_data GROUP BY ALL
),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY instance_id, parameter_id, time_period, time
        ORDER BY received_at DESC, value DESC NULLS LAST) AS version
    FROM versions
)
SELECT instance_id, parameter_id, time_period, time, sum(n)::BIGINT AS rows, count(*) AS versions,
       min(received_at) AS first_received_at, max(received_at) AS last_received_at,
       max(value) FILTER (WHERE version = 1) AS final_value
FROM ranked GROUP BY instance_id, parameter_id, time_period, time
HAVING count(*) >= 2
