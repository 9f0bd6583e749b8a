-- One row per configured page; boards without a positive page limit get the bare URL.
SELECT b.name AS source, g.page::INTEGER AS page, b.url || g.page::VARCHAR AS url
FROM job_boards b, LATERAL (SELECT unnest(range(1, b.max_pages + 1)) AS page) g
WHERE b.max_pages > 0
UNION ALL
SELECT name AS source, NULL::INTEGER AS page, url
FROM job_boards
WHERE max_pages IS NULL OR max_pages <= 0
