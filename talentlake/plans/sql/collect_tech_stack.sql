SELECT jt.dt, jt.job_id, list_sort(list(t.technology_name), 'ASC', 'NULLS FIRST') AS tech_stack
FROM job_technology jt LEFT JOIN technology t ON t.dt = jt.dt AND t.technology_id = jt.technology_id
GROUP BY jt.dt, jt.job_id
