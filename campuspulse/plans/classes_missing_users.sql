-- Classes matching ':ids:' lacking some of the users with ids 1 and 5.
WITH req AS (SELECT DISTINCT username FROM app_user WHERE id IN (1, 5)),
classes AS (SELECT id, urn FROM school_class WHERE regexp_matches(urn, ':ids:')),
present AS (
    SELECT m.class_id, count(DISTINCT u.username) AS n
    FROM class_member m JOIN app_user u ON u.id = m.user_id JOIN req ON req.username = u.username
    GROUP BY m.class_id
)
SELECT c.id AS class_id, c.urn, CAST((SELECT count(*) FROM req) - coalesce(p.n, 0) AS INTEGER) AS n_missing
FROM classes c LEFT JOIN present p ON p.class_id = c.id
WHERE (SELECT count(*) FROM req) - coalesce(p.n, 0) > 0
