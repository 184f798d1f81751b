-- Failed requests and their devices per UTC day, path and error code.
WITH failed AS (
  SELECT id, CAST(epoch_ms(received_millis) AS DATE) AS day, uri, device_id,
         list_distinct(json_extract_string(response, '$.errors[*].code')) AS codes
  FROM audit WHERE json_valid(response) AND response->>'$.result' = 'failure'
), coded AS (
  SELECT day, uri, device_id, unnest(CASE WHEN coalesce(len(codes), 0) = 0 THEN [NULL] ELSE codes END) AS code FROM failed
)
SELECT day, uri, code, count(*) AS requests, count(DISTINCT device_id) AS devices FROM coded GROUP BY ALL
