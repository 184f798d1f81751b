-- Older class report over LIKE-filtered classes, by total descending.
WITH classes AS (
    SELECT id, urn, name FROM school_class WHERE urn ILIKE '%lausd:2014:fall%' AND NOT urn ILIKE '%:seminar:%'
),
resp AS (SELECT DISTINCT id, user_id, campaign_id, privacy_state_id, upload_timestamp, epoch_millis FROM survey_response),
links AS (SELECT DISTINCT cc.class_id, cc.campaign_id FROM campaign_class cc JOIN classes c ON c.id = cc.class_id),
s AS (
    SELECT l.class_id, count(DISTINCT l.campaign_id) AS campaigns,
           count(r.id) FILTER (WHERE r.privacy_state_id = 1) AS shared, count(r.id) AS total,
           max(r.upload_timestamp) AS last_response, min(r.epoch_millis) AS mn, max(r.epoch_millis) AS mx,
           count(DISTINCT r.user_id) AS active
    FROM links l LEFT JOIN resp r ON r.campaign_id = l.campaign_id GROUP BY l.class_id
),
mem AS (SELECT class_id, count(*) AS n FROM (SELECT DISTINCT user_id, class_id FROM class_member) GROUP BY class_id)
SELECT CAST(row_number() OVER (ORDER BY coalesce(s.total, 0) DESC, c.urn, c.id) AS INTEGER) AS rank,
       c.name AS class, CAST(coalesce(s.campaigns, 0) AS BIGINT) AS campaigns,
       CAST(coalesce(s.shared, 0) AS BIGINT) AS shared, CAST(coalesce(s.total, 0) AS BIGINT) AS total,
       s.last_response,
       CAST(CAST((20 * (s.mx - s.mn) + 86400000) // 172800000 AS DECIMAL(20, 0)) / 10 AS DECIMAL(10, 1)) AS duration_days,
       CAST(CASE WHEN s.active > 0 THEN s.active END AS BIGINT) AS active_users,
       CAST(CASE WHEN mem.n > 0 THEN mem.n END AS BIGINT) AS total_users
FROM classes c LEFT JOIN s ON s.class_id = c.id LEFT JOIN mem ON mem.class_id = c.id
