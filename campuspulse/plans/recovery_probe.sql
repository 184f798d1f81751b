-- First rows past marks floor(max id / 2): newest 10 responses, oldest 20 resources, oldest 50 observer rows.
WITH r AS (SELECT DISTINCT id, upload_timestamp AS ts FROM survey_response WHERE id > (SELECT max(id) // 2 FROM survey_response)),
u AS (SELECT id, audit_timestamp AS ts FROM url_based_resource WHERE id > (SELECT max(id) // 2 FROM url_based_resource)),
o AS (SELECT id, last_modified_timestamp AS ts FROM observer_stream_data WHERE id > (SELECT max(id) // 2 FROM observer_stream_data))
SELECT * FROM (SELECT 'response' AS probe, CAST(row_number() OVER (ORDER BY id DESC) AS INTEGER) AS ord, id AS record_id, ts FROM r) WHERE ord <= 10
UNION ALL
SELECT * FROM (SELECT 'resource' AS probe, CAST(row_number() OVER (ORDER BY id) AS INTEGER) AS ord, id AS record_id, ts FROM u) WHERE ord <= 20
UNION ALL
SELECT * FROM (SELECT 'observer' AS probe, CAST(row_number() OVER (ORDER BY id) AS INTEGER) AS ord, id AS record_id, ts FROM o) WHERE ord <= 50
