-- Public-class campaigns, less protected URNs, without a response at or after 2015-04-01 minus 270 days.
WITH pub AS (SELECT id FROM school_class WHERE urn = 'urn:class:public'),
linked AS (SELECT DISTINCT campaign_id FROM campaign_class WHERE class_id IN (SELECT id FROM pub)),
resp AS (SELECT DISTINCT id, campaign_id, epoch_millis FROM survey_response),
recent AS (
    SELECT DISTINCT campaign_id FROM resp
    WHERE epoch_millis >= epoch_ms(TIMESTAMP '2015-04-01 00:00:00' - INTERVAL 270 DAY)
),
n AS (SELECT campaign_id, count(*) AS n FROM resp GROUP BY campaign_id)
SELECT c.id AS campaign_id, c.urn, c.creation_timestamp, CAST(coalesce(n.n, 0) AS BIGINT) AS n_responses
FROM campaign c LEFT JOIN n ON n.campaign_id = c.id
WHERE c.id IN (SELECT campaign_id FROM linked)
  AND c.id NOT IN (SELECT campaign_id FROM recent)
  AND c.urn NOT IN ('urn:campaign:public:snack', 'urn:campaign:public:media')
