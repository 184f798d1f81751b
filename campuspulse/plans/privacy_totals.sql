-- Global shared, private and total response counts (a repeated id counts once).
WITH r AS (SELECT DISTINCT id, privacy_state_id FROM survey_response)
SELECT CAST(sum(CASE WHEN privacy_state_id = 1 THEN 1 ELSE 0 END) AS BIGINT) AS shared,
       CAST(sum(CASE WHEN privacy_state_id = 2 THEN 1 ELSE 0 END) AS BIGINT) AS private,
       CAST(count(*) AS BIGINT) AS total
FROM r
