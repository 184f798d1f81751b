-- Per deployment class and upload week: responses, shared responses and distinct users of its campaigns.
WITH classes AS (
    SELECT id FROM school_class
    WHERE regexp_matches(urn, ':lausd:.*', 'i') AND NOT regexp_matches(urn, ' |Pilotnet', 'i')
),
links AS (SELECT DISTINCT cc.class_id, cc.campaign_id FROM campaign_class cc JOIN classes c ON c.id = cc.class_id),
r AS (
    SELECT DISTINCT id, user_id, campaign_id, privacy_state_id, CAST(date_trunc('week', upload_timestamp) AS DATE) AS week
    FROM survey_response
)
SELECT l.class_id, r.week, CAST(count(*) AS BIGINT) AS responses,
       CAST(count(*) FILTER (WHERE r.privacy_state_id = 1) AS BIGINT) AS shared,
       CAST(count(DISTINCT r.user_id) AS BIGINT) AS users
FROM r JOIN links l ON l.campaign_id = r.campaign_id
GROUP BY l.class_id, r.week
