-- For each parameter and UTC day, the top instances by daily maximum (NaN left out).
WITH $clean_samples,
daily AS (
    SELECT instance_id, parameter_id, timezone('UTC', date_trunc('day', timezone('UTC', time))) AS day_start,
           max(value) AS max_value
    FROM clean WHERE NOT isnan(value) GROUP BY ALL
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY parameter_id, day_start ORDER BY max_value DESC, instance_id) AS rank
    FROM daily
)
SELECT parameter_id, day_start, rank::INTEGER AS rank, instance_id, max_value FROM ranked WHERE rank <= $top_k
