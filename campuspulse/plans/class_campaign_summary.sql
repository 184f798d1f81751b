-- Per (deployment class, linked campaign): responses, last upload, span, and student participation.
WITH classes AS (
    SELECT id, urn, name FROM school_class
    WHERE regexp_matches(urn, ':lausd:.*', 'i') AND NOT regexp_matches(urn, ' |Pilotnet', 'i')
),
resp AS (SELECT DISTINCT id, user_id, campaign_id, privacy_state_id, upload_timestamp, epoch_millis FROM survey_response),
links AS (SELECT DISTINCT cc.class_id, cc.campaign_id FROM campaign_class cc JOIN classes c ON c.id = cc.class_id),
ms AS (
    SELECT campaign_id, count(*) FILTER (WHERE privacy_state_id = 1) AS shared, count(*) AS total,
           max(upload_timestamp) AS last_upload, min(epoch_millis) AS mn, max(epoch_millis) AS mx
    FROM resp GROUP BY campaign_id
),
students AS (
    SELECT DISTINCT m.user_id, m.class_id FROM class_member m JOIN app_user u ON u.id = m.user_id
    WHERE m.user_class_role_id = 2 AND (regexp_matches(u.username, 'lausd', 'i') OR regexp_matches(u.username, '^[0-9]'))
),
enrol AS (SELECT class_id, count(*) AS n FROM students GROUP BY class_id),
act AS (
    SELECT l.class_id, l.campaign_id, count(DISTINCT r.user_id) AS a
    FROM resp r JOIN links l ON l.campaign_id = r.campaign_id
    JOIN students s ON s.user_id = r.user_id AND s.class_id = l.class_id
    GROUP BY l.class_id, l.campaign_id
),
rows AS (
    SELECT c.id AS class_id, c.urn, c.name AS class, l.campaign_id, cp.name AS campaign_name,
           ms.shared, ms.total, ms.last_upload, ms.mn, ms.mx, coalesce(act.a, 0) AS act_std, coalesce(e.n, 0) AS tot_std
    FROM classes c
    LEFT JOIN links l ON l.class_id = c.id
    LEFT JOIN campaign cp ON cp.id = l.campaign_id
    LEFT JOIN ms ON ms.campaign_id = l.campaign_id
    LEFT JOIN act ON act.class_id = c.id AND act.campaign_id = l.campaign_id
    LEFT JOIN enrol e ON e.class_id = c.id
)
SELECT CAST(row_number() OVER (ORDER BY lower(urn), campaign_name NULLS FIRST, campaign_id NULLS FIRST, class_id) AS INTEGER) AS item,
       class,
       CASE WHEN campaign_name IS NULL THEN NULL
            WHEN strpos(campaign_name, ' ') = 0 THEN campaign_name
            WHEN strpos(substr(campaign_name, strpos(campaign_name, ' ') + 1), ' ') = 0 THEN campaign_name
            ELSE substr(campaign_name, 1, strpos(campaign_name, ' ') + strpos(substr(campaign_name, strpos(campaign_name, ' ') + 1), ' ') - 1)
       END AS campaign,
       CAST(coalesce(shared, 0) AS BIGINT) AS shared, CAST(coalesce(total, 0) AS BIGINT) AS total,
       coalesce(strftime(last_upload, '%m-%d-%y %H:%M'), '-') AS last_response,
       CASE WHEN last_upload IS NULL THEN '-'
            ELSE CAST(CAST(CAST((20 * (mx - mn) + 86400000) // 172800000 AS DECIMAL(20, 0)) / 10 AS DECIMAL(20, 1)) AS VARCHAR)
       END AS dur_days,
       CAST(act_std AS BIGINT) AS act_std, CAST(tot_std AS BIGINT) AS tot_std,
       CASE WHEN tot_std = 0 THEN '-'
            ELSE CAST(CAST(CAST((2000 * act_std + tot_std) // (2 * tot_std) AS DECIMAL(20, 0)) / 10 AS DECIMAL(20, 1)) AS VARCHAR)
       END AS pct_active
FROM rows
