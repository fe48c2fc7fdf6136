-- Each project with its members that have an instances row.
WITH $owners
SELECT m.project_id, m.instance_id, i.name AS instance_name
FROM members m JOIN instances i USING (instance_id)
