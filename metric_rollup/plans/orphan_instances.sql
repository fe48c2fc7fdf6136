-- Sampled instances no project lists, with their clean-sample count and time range.
WITH $clean_samples, $owners
SELECT c.instance_id, EXISTS (SELECT 1 FROM instances i WHERE i.instance_id = c.instance_id) AS in_catalog,
       count(*) AS samples, min(time) AS first_time, max(time) AS last_time
FROM clean c
WHERE c.instance_id NOT IN (SELECT instance_id FROM owner)
GROUP BY c.instance_id
