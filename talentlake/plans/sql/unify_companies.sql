WITH counted AS (SELECT company_raw, count(*) AS n FROM parsed_postings WHERE company_raw IS NOT NULL GROUP BY company_raw),
cores AS (
  SELECT *, regexp_replace(trim(regexp_replace(strip_accents(lower(company_raw)), '[^\p{L}\p{Nd}]+', ' ', 'g')),
                           ' (ltda|s a|sa|me)$', '') AS core
  FROM counted),
keyed AS (SELECT *, CASE WHEN core = '' THEN company_raw END AS own FROM cores)
SELECT company_raw,
       regexp_replace(first_value(company_raw) OVER (PARTITION BY core, own ORDER BY n DESC, company_raw),
                      '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS company,
       count(*) OVER (PARTITION BY core, own) AS spellings,
       (sum(n) OVER (PARTITION BY core, own))::BIGINT AS postings
FROM keyed
