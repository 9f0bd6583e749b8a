SELECT job_id, company_id, city_id, employment_type, job_url, source, salary_rs, title,
       modality, collecting_date, seniority, dt
FROM job
