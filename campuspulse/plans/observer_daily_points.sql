-- Per user and UTC day of device time: distinct points by uid, located points, first and last device time.
WITH p AS (
    SELECT user_id, CAST(make_timestamp(time * 1000) AS DATE) AS day, uid, time,
           (location_latitude IS NOT NULL AND location_longitude IS NOT NULL) AS located
    FROM observer_stream_data
),
u AS (SELECT user_id, day, uid, max(CAST(located AS INTEGER)) AS located, min(time) AS t0, max(time) AS t1 FROM p GROUP BY 1, 2, 3)
SELECT user_id, day, CAST(count(*) AS BIGINT) AS points, CAST(sum(located) AS BIGINT) AS located_points,
       min(t0) AS first_time, max(t1) AS last_time
FROM u GROUP BY user_id, day
