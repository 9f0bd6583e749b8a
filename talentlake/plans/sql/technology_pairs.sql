WITH tags AS (
  SELECT DISTINCT b.job_id, t.technology_name AS name
  FROM job_technology b
  JOIN job j ON j.dt = b.dt AND j.job_id = b.job_id
  JOIN technology t ON t.dt = b.dt AND t.technology_id = b.technology_id
  WHERE t.technology_name IS NOT NULL),
alone AS (SELECT name, count(*) AS jobs FROM tags GROUP BY name),
pairs AS (
  SELECT a.name AS technology_a, b.name AS technology_b, count(*) AS jobs
  FROM tags a JOIN tags b ON a.job_id = b.job_id AND a.name < b.name
  GROUP BY a.name, b.name)
SELECT technology_a, technology_b, p.jobs, p.jobs / a.jobs AS share_a, p.jobs / b.jobs AS share_b,
       p.jobs * (SELECT count(DISTINCT job_id) FROM job)::DOUBLE / (a.jobs::DOUBLE * b.jobs) AS lift
FROM pairs p JOIN alone a ON a.name = technology_a JOIN alone b ON b.name = technology_b
