WITH days AS (
  SELECT dt FROM job UNION SELECT dt FROM company UNION SELECT dt FROM city UNION SELECT dt FROM technology
  UNION SELECT dt FROM job_technology),
jobs AS (
  SELECT dt, count(*) AS n,
    count(*) FILTER (NOT EXISTS (SELECT 1 FROM company c WHERE c.dt = j.dt AND c.company_id = j.company_id)) AS no_company,
    count(*) FILTER (city_id IS NOT NULL
                     AND NOT EXISTS (SELECT 1 FROM city c WHERE c.dt = j.dt AND c.city_id = j.city_id)) AS no_city
  FROM job j GROUP BY dt),
tags AS (
  SELECT dt, count(*) AS n,
    count(*) FILTER (NOT EXISTS (SELECT 1 FROM job j WHERE j.dt = b.dt AND j.job_id = b.job_id)) AS no_job,
    count(*) FILTER (NOT EXISTS (
      SELECT 1 FROM technology t WHERE t.dt = b.dt AND t.technology_id = b.technology_id)) AS no_technology
  FROM job_technology b GROUP BY dt),
keys AS (
  SELECT dt, count(*) FILTER (id IS DISTINCT FROM sha256(name)) AS wrong
  FROM (SELECT dt, company_id AS id, company_name AS name FROM company
        UNION ALL SELECT dt, city_id, city_name FROM city
        UNION ALL SELECT dt, technology_id, technology_name FROM technology)
  GROUP BY dt)
SELECT dt, coalesce(jobs.n, 0) AS jobs, coalesce(no_company, 0) AS jobs_without_company,
       coalesce(no_city, 0) AS jobs_without_city, coalesce(tags.n, 0) AS tags, coalesce(no_job, 0) AS tags_without_job,
       coalesce(no_technology, 0) AS tags_without_technology, coalesce(wrong, 0) AS wrong_keys
FROM days LEFT JOIN jobs USING (dt) LEFT JOIN tags USING (dt) LEFT JOIN keys USING (dt)
