-- Whole words: no letter, decimal digit or underscore directly before or after.
WITH p AS (
    SELECT DISTINCT seniority_raw,
           trim(regexp_replace(title_raw, '[ \t\n\x0B\f\r]+', ' ', 'g'), ' ') AS title
    FROM parsed_postings
)
SELECT seniority_raw, title,
       CASE WHEN regexp_matches(lower(seniority_raw), '(^|[^\p{L}\p{Nd}_])(jr|júnior|junior)($|[^\p{L}\p{Nd}_])') THEN 'Junior'
            WHEN regexp_matches(lower(seniority_raw), '(^|[^\p{L}\p{Nd}_])(pl|pleno|mid|middle)($|[^\p{L}\p{Nd}_])') THEN 'Pleno'
            WHEN regexp_matches(lower(seniority_raw), '(^|[^\p{L}\p{Nd}_])(sr|sênior|senior)($|[^\p{L}\p{Nd}_])') THEN 'Senior'
            WHEN regexp_matches(lower(title), '(^|[^\p{L}\p{Nd}_])(jr|júnior|junior)($|[^\p{L}\p{Nd}_])') THEN 'Junior'
            WHEN regexp_matches(lower(title), '(^|[^\p{L}\p{Nd}_])(pl|pleno|mid|middle)($|[^\p{L}\p{Nd}_])') THEN 'Pleno'
            WHEN regexp_matches(lower(title), '(^|[^\p{L}\p{Nd}_])(sr|sênior|senior)($|[^\p{L}\p{Nd}_])') THEN 'Senior'
       END AS seniority
FROM p
