-- Per class and student: campaigns given, answered, responses to them and the last upload.
WITH students AS (
  SELECT DISTINCT class_id, user_id, username
  FROM class_member JOIN app_user ON app_user.id = user_id
  WHERE user_class_role_id = 2 AND (username ILIKE '%lausd%' OR regexp_matches(username, '^[0-9]'))
), links AS (SELECT DISTINCT class_id, campaign_id FROM campaign_class)
SELECT s.class_id, s.user_id, any_value(username) AS username, count(DISTINCT l.campaign_id) AS campaigns,
       count(DISTINCT r.campaign_id) AS answered, count(DISTINCT r.id) AS responses, max(upload_timestamp) AS last_upload
FROM students s
LEFT JOIN links l ON l.class_id = s.class_id
LEFT JOIN survey_response r ON r.user_id = s.user_id AND r.campaign_id = l.campaign_id
GROUP BY s.class_id, s.user_id
