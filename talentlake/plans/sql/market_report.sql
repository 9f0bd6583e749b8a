WITH latest AS (
  SELECT *, date_trunc('month', dt)::DATE AS month FROM job
  QUALIFY row_number() OVER (PARTITION BY date_trunc('month', dt), job_id ORDER BY dt DESC) = 1),
listed AS (
  SELECT l.month, c.city_name, l.seniority, l.modality, l.salary_rs
  FROM latest l LEFT JOIN city c ON c.dt = l.dt AND c.city_id = l.city_id)
SELECT month, grouping(city_name) = 1 AS all_cities, city_name, grouping(seniority) = 1 AS all_seniorities, seniority,
       grouping(modality) = 1 AS all_modalities, modality, count(*) AS jobs, count(salary_rs) AS paid_jobs,
       avg(salary_rs) AS average_salary, median(salary_rs) AS median_salary
FROM listed
GROUP BY month, CUBE (city_name, seniority, modality)
