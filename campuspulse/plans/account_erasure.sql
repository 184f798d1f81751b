-- Rows erased per closed account and table.
WITH closed AS (
    SELECT id AS user_id FROM app_user WHERE enabled = false
    UNION
    SELECT user_id FROM (
        SELECT user_id FROM class_member UNION SELECT user_id FROM survey_response
        UNION SELECT user_id FROM url_based_resource UNION SELECT user_id FROM observer_stream_data
    ) WHERE user_id NOT IN (SELECT id FROM app_user)
),
names AS (
    SELECT id AS user_id, username FROM app_user
    WHERE enabled = false AND username NOT IN (SELECT username FROM app_user WHERE enabled)
),
requests AS (
    SELECT DISTINCT a.id, n.user_id
    FROM audit a JOIN audit_parameter p ON p.audit_id = a.id AND p.param_key = 'user'
    JOIN names n ON n.username = p.param_value
),
hits AS (
    SELECT user_id, 'app_user' AS table_name, id AS item FROM closed JOIN app_user ON id = user_id
    UNION SELECT user_id, 'class_member', class_id FROM class_member
    UNION SELECT user_id, 'survey_response', id FROM survey_response
    UNION SELECT user_id, 'url_based_resource', id FROM url_based_resource
    UNION SELECT user_id, 'observer_stream_data', id FROM observer_stream_data
    UNION SELECT s.user_id, 'prompt_response', p.id
        FROM prompt_response p JOIN survey_response s ON s.id = p.survey_response_id
    UNION SELECT r.user_id, 'image_file', i.resource_id FROM image_file i JOIN url_based_resource r ON r.id = i.resource_id
    UNION SELECT user_id, 'audit', id FROM requests
    UNION SELECT q.user_id, 'audit_parameter', p.id FROM requests q JOIN audit_parameter p ON p.audit_id = q.id
    UNION SELECT q.user_id, 'audit_extra', e.id FROM requests q JOIN audit_extra e ON e.audit_id = q.id
    UNION SELECT n.user_id, 'campaign', c.id FROM names n JOIN campaign c ON list_contains(c.author_usernames, n.username)
)
SELECT user_id, table_name, count(*) AS rows
FROM hits WHERE user_id IN (SELECT user_id FROM closed)
GROUP BY user_id, table_name
