-- Per deployment class: linked campaigns, shared and total responses, last upload, device-time span in days.
WITH classes AS (
    SELECT id, urn FROM school_class
    WHERE regexp_matches(urn, ':lausd:.*', 'i') AND NOT regexp_matches(urn, ' |Pilotnet', 'i')
),
resp AS (SELECT DISTINCT id, campaign_id, privacy_state_id, upload_timestamp, epoch_millis FROM survey_response),
links AS (SELECT DISTINCT cc.class_id, cc.campaign_id FROM campaign_class cc JOIN classes c ON c.id = cc.class_id),
s AS (
    SELECT l.class_id, count(DISTINCT l.campaign_id) AS n_campaigns,
           count(r.id) FILTER (WHERE r.privacy_state_id = 1) AS shared, count(r.id) AS total,
           max(r.upload_timestamp) AS last_upload, min(r.epoch_millis) AS mn, max(r.epoch_millis) AS mx
    FROM links l LEFT JOIN resp r ON r.campaign_id = l.campaign_id GROUP BY l.class_id
)
SELECT c.id AS class_id, c.urn, CAST(coalesce(s.n_campaigns, 0) AS BIGINT) AS n_campaigns,
       CAST(coalesce(s.shared, 0) AS BIGINT) AS shared, CAST(coalesce(s.total, 0) AS BIGINT) AS total,
       s.last_upload, CAST(s.mx - s.mn AS DOUBLE) / 86400000 AS span_days
FROM classes c LEFT JOIN s ON s.class_id = c.id
