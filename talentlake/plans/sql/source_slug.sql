SELECT name, replace(lower(name), '.', '') AS source_slug FROM job_boards
