SELECT jt.dt, jt.job_id, jt.technology_id, t.technology_name
FROM job_technology jt LEFT JOIN technology t ON t.dt = jt.dt AND t.technology_id = jt.technology_id
