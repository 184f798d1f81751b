-- Responses per week (from Monday) and client, ignoring the client's case and outer spaces.
SELECT CAST(date_trunc('week', upload_timestamp) AS DATE) AS week_start, lower(trim(client)) AS client,
       count(DISTINCT id) AS responses
FROM survey_response
GROUP BY ALL
