-- Audit rows after 2015-03-01 and child rows past (smallest such id) - 1.
WITH a AS (SELECT id FROM audit WHERE db_timestamp > TIMESTAMP '2015-03-01 00:00:00'),
last AS (SELECT coalesce(min(id) - 1, 0) AS last_id FROM a)
SELECT 'audit' AS table_name, min(id) AS min_id, CAST(count(*) AS BIGINT) AS n FROM a
UNION ALL
SELECT 'audit_parameter', min(id), CAST(count(*) AS BIGINT) FROM audit_parameter WHERE audit_id > (SELECT last_id FROM last)
UNION ALL
SELECT 'audit_extra', min(id), CAST(count(*) AS BIGINT) FROM audit_extra WHERE audit_id > (SELECT last_id FROM last)
