-- Connected components of projects sharing instances: smallest member id and size.
WITH RECURSIVE members AS (SELECT DISTINCT project_id, unnest(instances) AS instance_id FROM projects),
links AS (
    SELECT DISTINCT a.project_id AS src, b.project_id AS dst
    FROM members a JOIN members b USING (instance_id)
),
reach(src, dst) AS (
    SELECT project_id, project_id FROM projects
    UNION
    SELECT r.src, l.dst FROM reach r JOIN links l ON l.src = r.dst
),
grouped AS (SELECT src AS project_id, min(dst) AS group_id FROM reach GROUP BY src)
SELECT project_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size FROM grouped
