-- One hourly weather row per place and hour: the newest forecast.
WITH hours AS (
WITH m AS (
  SELECT msg_value AS j FROM weather_messages WHERE json_valid(msg_value) AND json_type(msg_value) = 'OBJECT'
), p AS (
  SELECT json_extract_string(j, '$._metadata.source') AS source,
         json_extract_string(j, '$._metadata.city') AS city,
         TRY_CAST(json_extract(j, '$._metadata.lat') AS DOUBLE) AS lat,
         TRY_CAST(json_extract(j, '$._metadata.lon') AS DOUBLE) AS lon,
         json_extract_string(j, '$._metadata.ingested_at_utc') AS ingested_at_utc,
         TRY_CAST(json_extract(j, '$.hourly.time') AS VARCHAR[]) AS t,
         TRY_CAST(json_extract(j, '$.hourly.temperature_2m') AS DOUBLE[]) AS a_temp,
         TRY_CAST(json_extract(j, '$.hourly.precipitation') AS DOUBLE[]) AS a_precip,
         TRY_CAST(json_extract(j, '$.hourly.rain') AS DOUBLE[]) AS a_rain,
         TRY_CAST(json_extract(j, '$.hourly.snowfall') AS DOUBLE[]) AS a_snow,
         TRY_CAST(json_extract(j, '$.hourly.wind_speed_10m') AS DOUBLE[]) AS a_wind,
         TRY_CAST(json_extract(j, '$.hourly.visibility') AS DOUBLE[]) AS a_vis,
         TRY_CAST(json_extract(j, '$.hourly.weather_code') AS BIGINT[]) AS a_code
  FROM m WHERE json_type(j, '$.hourly.time') = 'ARRAY'
), h AS (
  SELECT source, city, lat, lon, ingested_at_utc, t[i] AS time_raw,
         CASE WHEN regexp_matches(t[i], '^\d{4}-\d{2}-\d{2}T([01]\d|2[0-3]):[0-5]\d$')
              THEN TRY_CAST(t[i] AS TIMESTAMP) END AS time,
         a_temp[i] AS temperature_2m, a_precip[i] AS precipitation_mm, a_rain[i] AS rain_mm,
         a_snow[i] AS snowfall_cm, a_wind[i] AS wind_speed_10m_kmh, a_vis[i] AS visibility_m,
         a_code[i] AS weather_code
  FROM p, range(1, len(p.t) + 1) AS r(i)
)
SELECT *, CAST(CASE WHEN snowfall_cm > 0 THEN 1.2 WHEN precipitation_mm > 0 THEN 1.1
                    WHEN wind_speed_10m_kmh >= 50 THEN 1.1 ELSE 1.0 END AS DOUBLE) AS weather_factor
FROM h
), ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY city, lat, lon, time
    ORDER BY ingested_at_utc DESC NULLS LAST, source DESC NULLS LAST, time_raw DESC NULLS LAST,
             temperature_2m DESC NULLS LAST, precipitation_mm DESC NULLS LAST, rain_mm DESC NULLS LAST,
             snowfall_cm DESC NULLS LAST, wind_speed_10m_kmh DESC NULLS LAST, visibility_m DESC NULLS LAST,
             weather_code DESC NULLS LAST, weather_factor DESC NULLS LAST) AS rn
  FROM hours
)
SELECT source, city, lat, lon, ingested_at_utc, time_raw, time, temperature_2m, precipitation_mm, rain_mm,
       snowfall_cm, wind_speed_10m_kmh, visibility_m, weather_code, weather_factor
FROM ranked WHERE rn = 1
