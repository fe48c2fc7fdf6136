-- Projects after the whole change feed: each id's latest change replaces its row.
WITH feed AS (SELECT DISTINCT ON (update_id) * FROM project_updates ORDER BY update_id),
winner AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY project_id ORDER BY updated_at DESC, update_id DESC) AS n
        FROM feed) WHERE n = 1
),
merged AS (
    SELECT project_id, name, instances FROM winner
    UNION ALL
    SELECT project_id, name, instances FROM projects WHERE project_id NOT IN (SELECT project_id FROM winner)
)
SELECT project_id, name, list_sort(list_distinct(coalesce(instances, []::BIGINT[]))) AS instances FROM merged
