-- One row per distinct answer of a distinct response to a known campaign, keyed by the campaign's file key.
WITH resp AS (SELECT DISTINCT id, user_id, campaign_id, survey_id, epoch_millis, upload_timestamp, privacy_state_id FROM survey_response),
ans AS (SELECT DISTINCT id, survey_response_id, prompt_id, prompt_type, response FROM prompt_response)
SELECT replace(c.urn, ':', '_') AS file_key, r.id AS survey_response_id, u.username, r.survey_id, a.prompt_id,
       a.prompt_type, a.response, r.epoch_millis, r.upload_timestamp,
       CASE r.privacy_state_id WHEN 1 THEN 'shared' WHEN 2 THEN 'private' END AS privacy
FROM ans a JOIN resp r ON r.id = a.survey_response_id JOIN campaign c ON c.id = r.campaign_id
LEFT JOIN app_user u ON u.id = r.user_id
