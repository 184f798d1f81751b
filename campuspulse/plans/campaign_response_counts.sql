-- Per campaign: response count per privacy code (as text) and their sum.
WITH r AS (SELECT DISTINCT id, campaign_id, privacy_state_id FROM survey_response),
per AS (SELECT campaign_id, CAST(privacy_state_id AS VARCHAR) AS k, count(*) AS n FROM r GROUP BY 1, 2)
SELECT c.id AS campaign_id, c.urn,
       coalesce(map_from_entries(list({'k': per.k, 'v': per.n}) FILTER (WHERE per.k IS NOT NULL)), MAP {}) AS by_privacy,
       CAST(coalesce(sum(per.n), 0) AS BIGINT) AS total
FROM campaign c LEFT JOIN per ON per.campaign_id = c.id
GROUP BY c.id, c.urn
