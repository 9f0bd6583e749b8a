SELECT title_raw, trim(regexp_replace(title_raw, '[ \t\n\x0B\f\r]+', ' ', 'g'), ' ') AS title
FROM (SELECT DISTINCT title_raw FROM parsed_postings)
