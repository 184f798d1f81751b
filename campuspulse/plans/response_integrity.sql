-- Counts per integrity check of the response family of tables.
WITH ans AS (SELECT DISTINCT id, survey_response_id, prompt_type, response FROM prompt_response),
resp AS (SELECT DISTINCT id, campaign_id, user_id FROM survey_response),
checks(check_name) AS (VALUES ('repeated_responses'), ('repeated_answers'), ('answers_without_response'),
    ('responses_unknown_campaign'), ('responses_unknown_user'), ('photos_without_resource'), ('resources_without_answer')),
counts AS (
    SELECT 'repeated_responses' AS c, (SELECT count(*) - count(DISTINCT id) FROM survey_response) AS n
    UNION ALL SELECT 'repeated_answers', (SELECT count(*) - count(DISTINCT id) FROM prompt_response)
    UNION ALL SELECT 'answers_without_response', (SELECT count(*) FROM ans WHERE survey_response_id NOT IN (SELECT id FROM resp))
    UNION ALL SELECT 'responses_unknown_campaign', (SELECT count(*) FROM resp WHERE campaign_id NOT IN (SELECT id FROM campaign))
    UNION ALL SELECT 'responses_unknown_user', (SELECT count(*) FROM resp WHERE user_id NOT IN (SELECT id FROM app_user))
    UNION ALL SELECT 'photos_without_resource', (SELECT count(*) FROM ans WHERE prompt_type = 'photo' AND response <> 'SKIPPED'
                                                  AND response NOT IN (SELECT uuid FROM url_based_resource))
    UNION ALL SELECT 'resources_without_answer', (SELECT count(*) FROM url_based_resource
                                                   WHERE uuid NOT IN (SELECT response FROM ans WHERE prompt_type = 'photo'))
)
SELECT check_name AS "check", CAST(coalesce(n, 0) AS BIGINT) AS n FROM checks LEFT JOIN counts ON counts.c = checks.check_name
