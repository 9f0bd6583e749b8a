WITH per_tech AS (
    SELECT jt.dt, t.technology_name, count(*) AS listings
    FROM job_technology jt
    JOIN technology t ON t.dt = jt.dt AND t.technology_id = jt.technology_id
    WHERE EXISTS (SELECT 1 FROM job j WHERE j.dt = jt.dt AND j.job_id = jt.job_id)
    GROUP BY jt.dt, t.technology_name
),
per_day AS (SELECT dt, count(*) AS day_listings FROM job GROUP BY dt)
SELECT p.dt, p.technology_name, p.listings::BIGINT AS listings,
       p.listings / d.day_listings AS share
FROM per_tech p JOIN per_day d ON d.dt = p.dt
