-- Classes by case-sensitive regex ':ids:', and by case-insensitive term 'ids' less the public class.
SELECT 'regex' AS mode, id AS class_id, urn, name FROM school_class WHERE regexp_matches(urn, ':ids:')
UNION ALL
SELECT 'search', id, urn, name FROM school_class
WHERE contains(lower(urn), 'ids') AND urn NOT IN ('urn:class:public')
