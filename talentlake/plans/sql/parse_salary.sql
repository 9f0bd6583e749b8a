SELECT salary_raw,
       CASE WHEN trim(salary_raw, ' ') <> '' THEN
           TRY_CAST(replace(replace(
               regexp_extract(salary_raw, 'R\$?[ \t\n\x0B\f\r]*([0-9.,]+)', 1), '.', ''), ',', '.') AS DOUBLE)
       END AS salary_rs
FROM (SELECT DISTINCT salary_raw FROM parsed_postings)
