-- Response measures per campaign name (merged ignoring case and surrounding spaces), by total descending.
WITH c AS (
    SELECT id, urn, name, lower(trim(name)) AS k FROM campaign
    WHERE urn ILIKE '%lausd:2014:fall%' AND NOT urn ILIKE '%:seminar:%'
),
resp AS (SELECT DISTINCT id, campaign_id, privacy_state_id, upload_timestamp, epoch_millis FROM survey_response),
g AS (
    SELECT c.k, arg_min(c.name, c.id) AS campaign, min(c.id) AS min_id, min(c.urn) AS min_urn,
           count(r.id) FILTER (WHERE r.privacy_state_id = 1) AS shared, count(r.id) AS total,
           max(r.upload_timestamp) AS last_response, min(r.epoch_millis) AS mn, max(r.epoch_millis) AS mx
    FROM c LEFT JOIN resp r ON r.campaign_id = c.id GROUP BY c.k
)
SELECT CAST(row_number() OVER (ORDER BY total DESC, min_urn, min_id) AS INTEGER) AS ord, campaign,
       CAST(shared AS BIGINT) AS shared, CAST(total AS BIGINT) AS total, last_response,
       CAST((mx - mn) // 86400000 AS BIGINT) AS period_days
FROM g
