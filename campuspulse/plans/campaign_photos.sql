-- Resources reached by photo answers of responses to campaigns 1, 2 and 3, once per answer.
WITH a AS (
    SELECT DISTINCT id, survey_response_id, prompt_type, response FROM prompt_response
    WHERE prompt_type = 'photo' AND survey_response_id IN (SELECT id FROM survey_response WHERE campaign_id IN (1, 2, 3))
)
SELECT u.* FROM a JOIN url_based_resource u ON u.uuid = a.response
