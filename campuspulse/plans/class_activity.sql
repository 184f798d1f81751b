-- Per deployment class: distinct students answering its campaigns and distinct campaigns they answered.
WITH classes AS (
    SELECT id FROM school_class
    WHERE regexp_matches(urn, ':lausd:.*', 'i') AND NOT regexp_matches(urn, ' |Pilotnet', 'i')
),
resp AS (SELECT DISTINCT id, user_id, campaign_id FROM survey_response),
links AS (SELECT DISTINCT cc.class_id, cc.campaign_id FROM campaign_class cc JOIN classes c ON c.id = cc.class_id),
students AS (
    SELECT DISTINCT m.user_id, m.class_id FROM class_member m JOIN app_user u ON u.id = m.user_id
    WHERE m.user_class_role_id = 2 AND (regexp_matches(u.username, 'lausd', 'i') OR regexp_matches(u.username, '^[0-9]'))
)
SELECT l.class_id, CAST(count(DISTINCT r.user_id) AS BIGINT) AS active_students,
       CAST(count(DISTINCT r.campaign_id) AS BIGINT) AS active_campaigns
FROM resp r JOIN links l ON l.campaign_id = r.campaign_id
JOIN students s ON s.user_id = r.user_id AND s.class_id = l.class_id
GROUP BY l.class_id
