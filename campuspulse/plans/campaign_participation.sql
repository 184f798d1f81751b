-- Per campaign name: responses, span, active users (credited to the lowest-id campaign answered) and memberships.
WITH c AS (
    SELECT id, urn, name, lower(trim(name)) AS k FROM campaign
    WHERE urn ILIKE '%lausd:2014:fall%' AND NOT urn ILIKE '%:seminar:%'
),
resp AS (SELECT DISTINCT id, user_id, campaign_id, privacy_state_id, upload_timestamp, epoch_millis FROM survey_response),
g AS (
    SELECT c.k, arg_min(c.name, c.id) AS campaign, min(c.id) AS min_id, min(lower(c.urn)) AS min_urn,
           count(r.id) FILTER (WHERE r.privacy_state_id = 1) AS shared, count(r.id) AS total,
           max(r.upload_timestamp) AS last_response, min(r.epoch_millis) AS mn, max(r.epoch_millis) AS mx
    FROM c LEFT JOIN resp r ON r.campaign_id = c.id GROUP BY c.k
),
firsts AS (SELECT user_id, min(campaign_id) AS campaign_id FROM resp WHERE campaign_id IN (SELECT id FROM c) GROUP BY user_id),
act AS (SELECT c.k, count(DISTINCT f.user_id) AS n FROM firsts f JOIN c ON c.id = f.campaign_id GROUP BY c.k),
sizes AS (SELECT class_id, count(*) AS n FROM (SELECT DISTINCT user_id, class_id FROM class_member) GROUP BY class_id),
tot AS (
    SELECT kc.k, sum(s.n) AS n
    FROM (SELECT DISTINCT c.k, cc.class_id FROM campaign_class cc JOIN c ON c.id = cc.campaign_id) kc
    JOIN sizes s ON s.class_id = kc.class_id GROUP BY kc.k
)
SELECT CAST(row_number() OVER (ORDER BY g.min_urn, g.min_id) AS INTEGER) AS rank, g.campaign,
       CAST(g.shared AS BIGINT) AS shared, CAST(g.total AS BIGINT) AS total, g.last_response,
       CAST((g.mx - g.mn) // 86400000 AS BIGINT) AS duration_days,
       CAST(CASE WHEN act.n > 0 THEN act.n END AS BIGINT) AS active_users,
       CAST(CASE WHEN tot.n > 0 THEN tot.n END AS BIGINT) AS total_users
FROM g LEFT JOIN act ON act.k = g.k LEFT JOIN tot ON tot.k = g.k
