WITH fields AS (
  SELECT source, dt, unnest([
    {'field': 'title_raw', 'filled': title_raw <> ''},
    {'field': 'company_raw', 'filled': company_raw <> ''},
    {'field': 'location_raw', 'filled': location_raw <> ''},
    {'field': 'salary_raw', 'filled': salary_raw <> ''},
    {'field': 'seniority_raw', 'filled': seniority_raw <> ''},
    {'field': 'employment_type_raw', 'filled': employment_type_raw <> ''},
    {'field': 'tech_stack_raw', 'filled': len(tech_stack_raw) > 0},
    {'field': 'job_url_raw', 'filled': job_url_raw <> ''}], recursive := true)
  FROM parsed_postings),
counts AS (
  SELECT source, dt, field, count(*) AS postings, count(*) FILTER (filled) AS filled
  FROM fields GROUP BY source, dt, field)
SELECT source, dt, field, postings, filled, filled / postings AS share,
       sum(filled) OVER earlier / sum(postings) OVER earlier AS earlier_share
FROM counts
WINDOW earlier AS (PARTITION BY source, field ORDER BY dt ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
