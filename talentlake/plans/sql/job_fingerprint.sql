WITH f AS (
    SELECT DISTINCT
        trim(regexp_replace(title_raw, '[ \t\n\x0B\f\r]+', ' ', 'g'), ' ') AS title,
        company_raw AS company,
        CASE WHEN location_raw IS NULL
               OR regexp_matches(lower(location_raw),
                    'remoto|remote|home[ \t\n\x0B\f\r]*office|anywhere|100%[ \t\n\x0B\f\r]*remote')
             THEN NULL
             ELSE trim(regexp_replace(regexp_extract(location_raw, '^([^(\-|/]+)', 1),
                                      '[ \t\n\x0B\f\r]{2,}', ' ', 'g'), ' ')
        END AS city,
        job_url_raw AS job_url
    FROM parsed_postings
)
SELECT title, company, city, job_url, sha256(concat_ws('||', title, company, city, job_url)) AS job_id
FROM f
