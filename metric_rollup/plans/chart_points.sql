-- The first, last, lowest and highest clean sample of each series in each column of a chart.
WITH $clean_samples,
placed AS (
    SELECT instance_id, parameter_id, time, value,
           ((epoch_us(time) - epoch_us($chart_start))::HUGEINT * $chart_width // (epoch_us($chart_end) - epoch_us($chart_start)))::INT AS chart_column
    FROM clean WHERE time >= $chart_start AND time < $chart_end AND NOT isnan(value)
)
SELECT instance_id, parameter_id, chart_column, time, value FROM placed
WINDOW per AS (PARTITION BY instance_id, parameter_id, chart_column ORDER BY time),
       back AS (PARTITION BY instance_id, parameter_id, chart_column ORDER BY time DESC),
       up AS (PARTITION BY instance_id, parameter_id, chart_column ORDER BY value, time),
       down AS (PARTITION BY instance_id, parameter_id, chart_column ORDER BY value DESC, time)
QUALIFY row_number() OVER per = 1 OR row_number() OVER back = 1 OR row_number() OVER up = 1 OR row_number() OVER down = 1
