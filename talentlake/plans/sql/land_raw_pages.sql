-- Pages before each board-day's first failure, landed and read back with their folder key.
WITH bounds AS (
    SELECT source, dt,
           min(page) FILTER (WHERE status_code <> 200) AS first_failed,
           bool_or(page IS NULL AND status_code <> 200) AS pageless_failed
    FROM raw_pages
    GROUP BY source, dt
)
SELECT r.source, replace(lower(r.source), '.', '') AS source_slug, r.page, r.url, r.status_code,
       r.html, r.collecting_date, r.dt, r.fetched_at
FROM raw_pages r JOIN bounds b ON r.source = b.source AND r.dt = b.dt
WHERE r.status_code = 200
  AND CASE WHEN r.page IS NULL THEN NOT coalesce(b.pageless_failed, false)
           ELSE b.first_failed IS NULL OR r.page < b.first_failed END
