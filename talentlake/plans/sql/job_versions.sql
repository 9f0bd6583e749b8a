WITH run_dates AS (SELECT dt, row_number() OVER (ORDER BY dt) AS day FROM (SELECT DISTINCT dt FROM job)),
ranked AS (
  SELECT j.*, day - dense_rank() OVER (
    PARTITION BY job_id, company_id, city_id, employment_type, job_url, source, salary_rs, title, modality, seniority
    ORDER BY dt) AS stretch
  FROM job j JOIN run_dates USING (dt))
SELECT job_id, min(dt) AS valid_from, max(dt) AS valid_to, company_id, city_id, employment_type, job_url, source,
       salary_rs, title, modality, seniority
FROM ranked
GROUP BY job_id, company_id, city_id, employment_type, job_url, source, salary_rs, title, modality, seniority, stretch
