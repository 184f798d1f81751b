-- Students per deployment class; classes without students give no row.
WITH classes AS (
    SELECT id FROM school_class
    WHERE regexp_matches(urn, ':lausd:.*', 'i') AND NOT regexp_matches(urn, ' |Pilotnet', 'i')
),
students AS (
    SELECT DISTINCT m.user_id, m.class_id FROM class_member m JOIN app_user u ON u.id = m.user_id
    WHERE m.user_class_role_id = 2 AND (regexp_matches(u.username, 'lausd', 'i') OR regexp_matches(u.username, '^[0-9]'))
)
SELECT s.class_id, CAST(count(*) AS BIGINT) AS n_students
FROM students s JOIN classes c ON c.id = s.class_id GROUP BY s.class_id
