-- Inactive public campaigns labelled 'delete' (created before the 90-day cutoff) or 'warn' (up to the 81-day cutoff).
WITH pub AS (SELECT id FROM school_class WHERE urn = 'urn:class:public'),
linked AS (SELECT DISTINCT campaign_id FROM campaign_class WHERE class_id IN (SELECT id FROM pub)),
recent AS (
    SELECT DISTINCT campaign_id FROM survey_response
    WHERE epoch_millis >= epoch_ms(TIMESTAMP '2015-04-01 00:00:00' - INTERVAL 270 DAY)
)
SELECT id AS campaign_id,
       CASE WHEN creation_timestamp < TIMESTAMP '2015-04-01 00:00:00' - INTERVAL 90 DAY THEN 'delete' ELSE 'warn' END AS decision
FROM campaign
WHERE id IN (SELECT campaign_id FROM linked) AND id NOT IN (SELECT campaign_id FROM recent)
  AND urn NOT IN ('urn:campaign:public:snack', 'urn:campaign:public:media')
  AND creation_timestamp <= TIMESTAMP '2015-04-01 00:00:00' - INTERVAL 81 DAY
