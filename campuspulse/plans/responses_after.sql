-- Responses uploaded strictly after 2015-01-01.
SELECT DISTINCT id, upload_timestamp, campaign_id FROM survey_response WHERE upload_timestamp > TIMESTAMP '2015-01-01 00:00:00'
