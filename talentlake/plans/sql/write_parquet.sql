-- Written and read back unchanged: every posting, repeats kept.
SELECT title_raw, company_raw, location_raw, salary_raw, seniority_raw, employment_type_raw,
       tech_stack_raw, job_url_raw, collecting_date_raw, source, dt
FROM parsed_postings
