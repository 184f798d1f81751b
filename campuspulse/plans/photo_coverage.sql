-- Per class: photo answers with and without a stored image, and the users behind those without.
WITH stored AS (
  SELECT DISTINCT uuid FROM url_based_resource JOIN image_file ON resource_id = id WHERE octet_length(content) > 0
), photos AS (
  SELECT DISTINCT id, survey_response_id, response IN (SELECT uuid FROM stored) AS has_image
  FROM prompt_response WHERE prompt_type = 'photo' AND response NOT IN ('SKIPPED', 'NOT_DISPLAYED')
)
SELECT c.id AS class_id, any_value(c.name) AS class, count(DISTINCT p.id) FILTER (has_image) AS with_image,
       count(DISTINCT p.id) FILTER (NOT has_image) AS without_image,
       count(DISTINCT r.user_id) FILTER (NOT has_image) AS users_without
FROM photos p
JOIN survey_response r ON r.id = p.survey_response_id
JOIN campaign_class l ON l.campaign_id = r.campaign_id
JOIN school_class c ON c.id = l.class_id
GROUP BY c.id
