SELECT salary_rs,
       CASE WHEN salary_rs IS NULL THEN 'Não informado'
            ELSE 'R$ ' || replace(replace(replace(format('{:,.2f}', salary_rs), ',', '#'), '.', ','), '#', '.')
       END AS salary_label
FROM (SELECT DISTINCT salary_rs FROM job)
