-- Machines after the whole change feed: each id's latest change replaces its row.
WITH feed AS (SELECT DISTINCT ON (update_id) * FROM instance_updates ORDER BY update_id),
winner AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY instance_id ORDER BY updated_at DESC, update_id DESC) AS n
        FROM feed) WHERE n = 1
),
merged AS (
    SELECT instance_id, name, parameters FROM winner
    UNION ALL
    SELECT instance_id, name, parameters FROM instances WHERE instance_id NOT IN (SELECT instance_id FROM winner)
)
SELECT instance_id, name, list_sort(list_distinct(coalesce(parameters, []::BIGINT[]))) AS parameters FROM merged
