-- Class summary of deployment ('all', 'all', 0): one numbered row per class in URN order.
WITH classes AS (
    SELECT id, urn, name FROM school_class
    WHERE regexp_matches(urn, ':lausd:.*', 'i') AND NOT regexp_matches(urn, ' |Pilotnet', 'i')
),
resp AS (
    SELECT DISTINCT id, user_id, campaign_id, privacy_state_id, upload_timestamp, epoch_millis FROM survey_response
),
links AS (
    SELECT DISTINCT cc.class_id, cc.campaign_id FROM campaign_class cc JOIN classes c ON c.id = cc.class_id
),
cstats AS (
    SELECT l.class_id, count(DISTINCT l.campaign_id) AS tot_cp,
           count(r.id) FILTER (WHERE r.privacy_state_id = 1) AS shared, count(r.id) AS total,
           max(r.upload_timestamp) AS last_upload, min(r.epoch_millis) AS mn, max(r.epoch_millis) AS mx
    FROM links l LEFT JOIN resp r ON r.campaign_id = l.campaign_id
    GROUP BY l.class_id
),
students AS (
    SELECT DISTINCT m.user_id, m.class_id FROM class_member m JOIN app_user u ON u.id = m.user_id
    WHERE m.user_class_role_id = 2 AND (regexp_matches(u.username, 'lausd', 'i') OR regexp_matches(u.username, '^[0-9]'))
),
enrol AS (SELECT class_id, count(*) AS n FROM students GROUP BY class_id),
act AS (
    SELECT l.class_id, count(DISTINCT r.user_id) AS act_std, count(DISTINCT r.campaign_id) AS act_cp
    FROM resp r JOIN links l ON l.campaign_id = r.campaign_id
    JOIN students s ON s.user_id = r.user_id AND s.class_id = l.class_id
    GROUP BY l.class_id
)
SELECT CAST(row_number() OVER (ORDER BY lower(c.urn), c.id) AS INTEGER) AS rank,
       c.name AS class,
       CAST(coalesce(cs.tot_cp, 0) AS BIGINT) AS tot_cp,
       CAST(coalesce(a.act_cp, 0) AS BIGINT) AS act_cp,
       CAST(coalesce(cs.shared, 0) AS BIGINT) AS shared,
       CAST(coalesce(cs.total, 0) AS BIGINT) AS total,
       coalesce(strftime(cs.last_upload, '%m-%d-%y %H:%M'), '-') AS last_response,
       CASE WHEN cs.last_upload IS NULL THEN '-'
            ELSE CAST(CAST(CAST((20 * (cs.mx - cs.mn) + 86400000) // 172800000 AS DECIMAL(20, 0)) / 10 AS DECIMAL(20, 1)) AS VARCHAR)
       END AS dur_days,
       CASE WHEN e.n IS NULL THEN NULL ELSE CAST(coalesce(a.act_std, 0) AS BIGINT) END AS act_std,
       CAST(e.n AS BIGINT) AS tot_std,
       CASE WHEN e.n IS NULL THEN NULL
            ELSE CAST(CAST((2000 * coalesce(a.act_std, 0) + e.n) // (2 * e.n) AS DECIMAL(20, 0)) / 10 AS DECIMAL(5, 1))
       END AS pct_active
FROM classes c
LEFT JOIN cstats cs ON cs.class_id = c.id
LEFT JOIN enrol e ON e.class_id = c.id
LEFT JOIN act a ON a.class_id = c.id
