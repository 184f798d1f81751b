-- Per UTC day and location provider: distinct points by uid and their share of the day's points.
WITH p AS (
    SELECT CAST(make_timestamp(time * 1000) AS DATE) AS day,
           CASE WHEN coalesce(trim(location_provider), '') = '' THEN 'unknown' ELSE location_provider END AS provider,
           uid
    FROM observer_stream_data
),
g AS (SELECT day, provider, count(DISTINCT uid) AS points FROM p GROUP BY day, provider),
d AS (SELECT day, sum(points) AS total FROM g GROUP BY day)
SELECT g.day, g.provider, CAST(g.points AS BIGINT) AS points,
       CAST(CAST((2000 * g.points + d.total) // (2 * d.total) AS DECIMAL(20, 0)) / 10 AS DECIMAL(5, 1)) AS share_pct
FROM g JOIN d ON d.day = g.day
