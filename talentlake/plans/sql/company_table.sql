SELECT DISTINCT dt, company_raw AS company_name, sha256(company_raw) AS company_id
FROM parsed_postings
WHERE title_raw IS NOT NULL AND company_raw IS NOT NULL
