-- Deduplicated traffic records per congestion level.
WITH d AS (
WITH rec AS (
WITH m AS (
  SELECT msg_value AS j FROM traffic_messages WHERE json_valid(msg_value) AND json_type(msg_value) = 'OBJECT'
), r AS (
  SELECT json_extract_string(j, '$.source') AS source,
         json_extract_string(j, '$.station_id') AS station_id,
         json_extract_string(j, '$.station_name') AS station_name,
         json_extract_string(j, '$.road_name') AS road_name,
         json_extract_string(j, '$.direction') AS direction,
         TRY_CAST(json_extract(j, '$.lat') AS DOUBLE) AS lat,
         TRY_CAST(json_extract(j, '$.lon') AS DOUBLE) AS lon,
         json_extract_string(j, '$.measurement_time') AS measurement_time_raw,
         TRY_CAST(json_extract(j, '$.period_minutes') AS INTEGER) AS period_minutes,
         TRY_CAST(json_extract(j, '$.vehicle_count') AS INTEGER) AS vehicle_count,
         TRY_CAST(json_extract(j, '$.avg_speed_kmh') AS DOUBLE) AS avg_speed_kmh,
         json_extract_string(j, '$._metadata.ingested_at_utc') AS ingested_at_utc
  FROM m
), t AS (
  SELECT *,
         CASE WHEN regexp_matches(measurement_time_raw, '^\d{4}-\d{2}-\d{2}[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d$')
              THEN TRY_CAST(replace(measurement_time_raw, 'T', ' ') AS TIMESTAMP) END AS measurement_time,
         CAST(CASE WHEN avg_speed_kmh < 20 THEN 1.5 WHEN avg_speed_kmh < 30 THEN 1.3 WHEN avg_speed_kmh < 40 THEN 1.15
              WHEN vehicle_count >= 2000 THEN 1.4 WHEN vehicle_count >= 1500 THEN 1.25
              WHEN vehicle_count >= 1000 THEN 1.15 ELSE 1.0 END AS DOUBLE) AS traffic_factor
  FROM r WHERE station_id IS NOT NULL
)
SELECT source, station_id, station_name, road_name, direction, lat, lon, measurement_time_raw,
       measurement_time, period_minutes, vehicle_count, avg_speed_kmh, ingested_at_utc, traffic_factor,
       CASE WHEN traffic_factor >= 1.4 THEN 'high' WHEN traffic_factor >= 1.2 THEN 'medium' ELSE 'low' END
         AS congestion_level
FROM t
), ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY station_id, measurement_time, road_name, direction
    ORDER BY ingested_at_utc DESC NULLS LAST, source DESC NULLS LAST, station_name DESC NULLS LAST,
             lat DESC NULLS LAST, lon DESC NULLS LAST, measurement_time_raw DESC NULLS LAST,
             period_minutes DESC NULLS LAST, vehicle_count DESC NULLS LAST, avg_speed_kmh DESC NULLS LAST,
             traffic_factor DESC NULLS LAST, congestion_level DESC NULLS LAST) AS rn
  FROM rec
)
SELECT source, station_id, station_name, road_name, direction, lat, lon, measurement_time_raw,
       measurement_time, period_minutes, vehicle_count, avg_speed_kmh, ingested_at_utc, traffic_factor,
       congestion_level
FROM ranked WHERE rn = 1
)
SELECT congestion_level, count(*) AS count FROM d GROUP BY congestion_level
