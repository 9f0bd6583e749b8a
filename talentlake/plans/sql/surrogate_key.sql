SELECT company_raw, sha256(company_raw) AS company_id
FROM (SELECT DISTINCT company_raw FROM parsed_postings)
