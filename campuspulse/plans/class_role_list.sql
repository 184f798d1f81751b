-- Per class: 'username;role' items sorted by username, joined with ','.
WITH m AS (
    SELECT DISTINCT ON (cm.class_id, cm.user_id) cm.class_id, u.username,
           CASE cm.user_class_role_id WHEN 1 THEN 'privileged' WHEN 2 THEN 'restricted' END AS role
    FROM class_member cm JOIN app_user u ON u.id = cm.user_id
)
SELECT class_id, string_agg(username || ';' || role, ',' ORDER BY username, role) AS role_list
FROM m WHERE role IS NOT NULL GROUP BY class_id
