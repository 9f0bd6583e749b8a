WITH stacks AS (
    SELECT jt.dt, jt.job_id, list_sort(list(t.technology_name), 'ASC', 'NULLS FIRST') AS tech_stack
    FROM job_technology jt LEFT JOIN technology t ON t.dt = jt.dt AND t.technology_id = jt.technology_id
    GROUP BY jt.dt, jt.job_id
),
listings AS (
    SELECT j.job_id, j.company_id, j.city_id, j.employment_type, j.job_url, j.source, j.salary_rs,
           j.title, j.modality, j.collecting_date, j.seniority, j.dt, c.company_name, ci.city_name,
           coalesce(s.tech_stack, []::VARCHAR[]) AS tech_stack
    FROM job j
    LEFT JOIN company c ON c.dt = j.dt AND c.company_id = j.company_id
    LEFT JOIN city ci ON ci.dt = j.dt AND ci.city_id = j.city_id
    LEFT JOIN stacks s ON s.dt = j.dt AND s.job_id = j.job_id
)
SELECT count(*)::BIGINT AS n FROM listings
WHERE regexp_matches(title, 'dados', 'i')
  AND list_has_any(tech_stack, ['python', 'sql'])
  AND collecting_date BETWEEN DATE '2026-06-01' AND DATE '2026-07-15'
