-- max(id) - last backed-up id (1000) for three tables.
SELECT 'survey_response' AS table_name, CAST(coalesce(max(id), 0) - 1000 AS BIGINT) AS "offset" FROM survey_response
UNION ALL SELECT 'audit', CAST(coalesce(max(id), 0) - 1000 AS BIGINT) FROM audit
UNION ALL SELECT 'observer_stream_data', CAST(coalesce(max(id), 0) - 1000 AS BIGINT) FROM observer_stream_data
