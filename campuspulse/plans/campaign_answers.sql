-- Answer rows of responses to campaigns 1, 2 and 3.
SELECT DISTINCT p.* FROM prompt_response p
WHERE p.survey_response_id IN (SELECT id FROM survey_response WHERE campaign_id IN (1, 2, 3))
