-- Per (campaign, prompt, type): answers, skipped, not displayed, and skipped percent half up to one decimal.
WITH r AS (SELECT DISTINCT id, campaign_id FROM survey_response),
a AS (SELECT DISTINCT id, survey_response_id, prompt_id, prompt_type, response FROM prompt_response),
g AS (
    SELECT r.campaign_id, a.prompt_id, a.prompt_type, count(*) AS answers,
           count(*) FILTER (WHERE a.response = 'SKIPPED') AS skipped,
           count(*) FILTER (WHERE a.response = 'NOT_DISPLAYED') AS not_displayed
    FROM a JOIN r ON r.id = a.survey_response_id GROUP BY 1, 2, 3
)
SELECT campaign_id, prompt_id, prompt_type, CAST(answers AS BIGINT) AS answers, CAST(skipped AS BIGINT) AS skipped,
       CAST(not_displayed AS BIGINT) AS not_displayed,
       CAST(CAST((2000 * skipped + answers) // (2 * answers) AS DECIMAL(20, 0)) / 10 AS DECIMAL(5, 1)) AS skipped_pct
FROM g
