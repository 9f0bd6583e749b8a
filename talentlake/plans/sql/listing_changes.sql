WITH listed AS (SELECT DISTINCT dt, job_id FROM job),
pairs AS (SELECT dt, lag(dt) OVER (ORDER BY dt) AS prev_dt FROM (SELECT DISTINCT dt FROM listed)),
now AS (SELECT l.dt, l.job_id, p.prev_dt FROM listed l JOIN pairs p ON p.dt = l.dt),
earlier AS (SELECT p.dt, l.job_id, p.prev_dt FROM listed l JOIN pairs p ON p.prev_dt = l.dt)
SELECT coalesce(n.dt, e.dt) AS dt, coalesce(n.job_id, e.job_id) AS job_id,
       coalesce(n.prev_dt, e.prev_dt) AS prev_dt,
       CASE WHEN n.job_id IS NOT NULL AND e.job_id IS NOT NULL THEN 'continuing'
            WHEN n.job_id IS NOT NULL THEN 'new'
            ELSE 'gone' END AS status
FROM now n FULL OUTER JOIN earlier e ON n.dt = e.dt AND n.job_id = e.job_id
