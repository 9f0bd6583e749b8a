WITH c AS (
    SELECT DISTINCT dt,
        CASE WHEN location_raw IS NULL
               OR regexp_matches(lower(location_raw),
                    'remoto|remote|home[ \t\n\x0B\f\r]*office|anywhere|100%[ \t\n\x0B\f\r]*remote')
             THEN NULL
             ELSE trim(regexp_replace(regexp_extract(location_raw, '^([^(\-|/]+)', 1),
                                      '[ \t\n\x0B\f\r]{2,}', ' ', 'g'), ' ')
        END AS city_name
    FROM parsed_postings
    WHERE title_raw IS NOT NULL AND company_raw IS NOT NULL
)
SELECT dt, city_name, sha256(city_name) AS city_id FROM c
