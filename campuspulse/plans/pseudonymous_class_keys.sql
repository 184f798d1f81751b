-- Class keys with the school and teacher fields replaced by the teacher account.
WITH classes AS (
    SELECT id, urn FROM school_class
    WHERE contains(lower(urn), 'ids') AND urn NOT IN ('urn:class:pilotnet:IDS_PD:2014')
),
m AS (
    SELECT DISTINCT ON (cm.class_id, cm.user_id) cm.class_id, cm.user_class_role_id, u.username
    FROM class_member cm JOIN app_user u ON u.id = cm.user_id WHERE contains(u.username, 'lausd-')
),
t AS (
    SELECT c.id AS class_id, c.urn, max(m.username) FILTER (WHERE m.user_class_role_id = 1) AS teacher
    FROM classes c LEFT JOIN m ON m.class_id = c.id GROUP BY c.id, c.urn
)
SELECT class_id, urn, teacher,
       replace(CASE WHEN regexp_matches(urn, '(urn:class:lausd:\d.*:(?:fall|spring):).*?:.*?(:.*)')
                    THEN regexp_extract(urn, '^(.*?)urn:class:lausd:\d.*:(?:fall|spring):', 1)
                         || regexp_extract(urn, '(urn:class:lausd:\d.*:(?:fall|spring):).*?:.*?(:.*)', 1)
                         || coalesce(teacher, 'unknown')
                         || regexp_extract(urn, '(urn:class:lausd:\d.*:(?:fall|spring):).*?:.*?(:.*)', 2)
                    ELSE urn END, ':', '.') AS key,
       regexp_matches(urn, '(urn:class:lausd:\d.*:(?:fall|spring):).*?:.*?(:.*)') AS rewritten
FROM t
