-- Registry pages in the page manifest, before each board-day's first failure among these.
WITH manifest AS (
    SELECT b.name AS source, g.page::INTEGER AS page
    FROM job_boards b, LATERAL (SELECT unnest(range(1, b.max_pages + 1)) AS page) g
    WHERE b.max_pages > 0
    UNION ALL
    SELECT name, NULL::INTEGER FROM job_boards WHERE max_pages IS NULL OR max_pages <= 0
),
asked AS (
    SELECT * FROM raw_pages r
    WHERE EXISTS (SELECT 1 FROM manifest m WHERE m.source = r.source AND m.page IS NOT DISTINCT FROM r.page)
),
bounds AS (
    SELECT source, dt,
           min(page) FILTER (WHERE status_code <> 200) AS first_failed,
           bool_or(page IS NULL AND status_code <> 200) AS pageless_failed
    FROM asked
    GROUP BY source, dt
)
SELECT r.source, replace(lower(r.source), '.', '') AS source_slug, r.page, r.url, r.status_code,
       r.html, r.collecting_date, r.dt, r.fetched_at
FROM asked r JOIN bounds b ON r.source = b.source AND r.dt = b.dt
WHERE r.status_code = 200
  AND CASE WHEN r.page IS NULL THEN NOT coalesce(b.pageless_failed, false)
           ELSE b.first_failed IS NULL OR r.page < b.first_failed END
