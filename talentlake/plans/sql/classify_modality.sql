SELECT location_raw,
       CASE WHEN location_raw IS NULL THEN NULL
            WHEN regexp_matches(lower(location_raw),
                   'remoto|remote|home[ \t\n\x0B\f\r]*office|anywhere|100%[ \t\n\x0B\f\r]*remote')
            THEN 'remoto'
            WHEN regexp_matches(lower(location_raw), 'h[ií]brido|hybrid|flex') THEN 'hibrido'
            ELSE 'presencial'
       END AS modality
FROM (SELECT DISTINCT location_raw FROM parsed_postings)
