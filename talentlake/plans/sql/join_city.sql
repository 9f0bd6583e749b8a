SELECT j.job_id, j.company_id, j.city_id, j.employment_type, j.job_url, j.source, j.salary_rs,
       j.title, j.modality, j.collecting_date, j.seniority, j.dt, c.company_name, ci.city_name
FROM job j
LEFT JOIN company c ON c.dt = j.dt AND c.company_id = j.company_id
LEFT JOIN city ci ON ci.dt = j.dt AND ci.city_id = j.city_id
