SELECT source, page, url, status_code, html, collecting_date, dt, fetched_at
FROM raw_pages
WHERE status_code = 200
