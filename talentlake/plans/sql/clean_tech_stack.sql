-- Null or empty lists give null; otherwise each element equal to an earlier one is dropped
-- (an element is kept where its first position is its own; a null matches a null).
SELECT tech_stack_raw,
       CASE WHEN len(tech_stack_raw) > 0 THEN
           list_filter(tech_stack_raw, lambda x, i: list_position(tech_stack_raw, x) = i)
       END AS tech_stack
FROM (SELECT DISTINCT tech_stack_raw FROM parsed_postings)
