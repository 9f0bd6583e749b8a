WITH untagged AS (
  SELECT dt, job_id, lower(title) AS title FROM job j
  WHERE NOT EXISTS (SELECT 1 FROM job_technology b WHERE b.dt = j.dt AND b.job_id = j.job_id)),
contained AS MATERIALIZED (
  SELECT j.dt, job_id, title, technology_id, technology_name
  FROM untagged j JOIN technology t ON t.dt = j.dt
  WHERE technology_name != '' AND contains(title, lower(technology_name)))
SELECT dt, job_id, technology_id, technology_name FROM contained
WHERE regexp_matches(title, '(^|[^\p{L}\p{Nd}+#])' || regexp_escape(lower(technology_name)) || '($|[^\p{L}\p{Nd}+#])')
