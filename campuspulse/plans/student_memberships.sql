-- Student memberships: role 2 and a school-style username; memberships of unknown users dropped.
SELECT DISTINCT m.user_id, m.class_id, u.username
FROM class_member m JOIN app_user u ON u.id = m.user_id
WHERE m.user_class_role_id = 2 AND (regexp_matches(u.username, 'lausd', 'i') OR regexp_matches(u.username, '^[0-9]'))
