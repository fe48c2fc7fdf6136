-- Fragment: clean minute samples of $samples (tag exactly '1m', winner per key, null values dropped).
ranked_samples AS (
    SELECT *, row_number() OVER (
        PARTITION BY instance_id, parameter_id, time
        ORDER BY received_at DESC, value DESC NULLS LAST) AS version
    FROM $samples
    WHERE time_period = '1m'
),
clean AS (
    SELECT instance_id, parameter_id, time, value, received_at
    FROM ranked_samples WHERE version = 1 AND value IS NOT NULL
)
