-- Per parsable payload: city, number of hours, first and last hour text.
WITH m AS (
  SELECT msg_offset, msg_value AS j FROM weather_messages WHERE json_valid(msg_value) AND json_type(msg_value) = 'OBJECT'
), p AS (
  SELECT msg_offset, json_extract_string(j, '$._metadata.city') AS city,
         CASE WHEN json_type(j, '$.hourly.time') = 'ARRAY' THEN TRY_CAST(json_extract(j, '$.hourly.time') AS VARCHAR[]) END AS t
  FROM m
)
SELECT msg_offset, city, CAST(coalesce(len(t), 0) AS INTEGER) AS hours, list_min(t) AS time_min, list_max(t) AS time_max
FROM p
