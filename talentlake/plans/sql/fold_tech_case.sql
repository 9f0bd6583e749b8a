-- Clean the list, lower-case every element, then drop elements equal to an earlier one.
WITH lowered AS (
    SELECT tech_stack_raw,
           CASE WHEN len(tech_stack_raw) > 0 THEN list_transform(tech_stack_raw, lambda x: lower(x)) END AS l
    FROM (SELECT DISTINCT tech_stack_raw FROM parsed_postings)
)
SELECT tech_stack_raw,
       list_filter(l, lambda x, i: list_position(l, x) = i) AS tech_stack_normalized
FROM lowered
