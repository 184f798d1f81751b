-- Per class found by 'ids': its teacher (greatest 'lausd-' username with role 1) and sorted matching members.
WITH classes AS (
    SELECT id, urn FROM school_class
    WHERE contains(lower(urn), 'ids') AND urn NOT IN ('urn:class:pilotnet:IDS_PD:2014')
),
m AS (
    SELECT DISTINCT ON (cm.class_id, cm.user_id) cm.class_id, cm.user_id, cm.user_class_role_id, u.username
    FROM class_member cm JOIN app_user u ON u.id = cm.user_id
    WHERE contains(u.username, 'lausd-')
)
SELECT c.id AS class_id, c.urn,
       max(m.username) FILTER (WHERE m.user_class_role_id = 1) AS teacher,
       coalesce(list_sort(list(DISTINCT m.username) FILTER (WHERE m.username IS NOT NULL)), []) AS members
FROM classes c LEFT JOIN m ON m.class_id = c.id
GROUP BY c.id, c.urn
