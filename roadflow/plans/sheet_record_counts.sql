-- Records per kept sheet.
WITH c AS (
  SELECT source_file, sheet_name, row_index, col_index, regexp_replace(value, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS value FROM count_cells
), cells AS (SELECT * FROM c WHERE value IS NOT NULL AND value <> ''),
h AS (
  SELECT source_file, sheet_name,
         max(value) FILTER (WHERE row_index = 0 AND col_index = 1) AS station_id,
         max(value) FILTER (WHERE row_index = 1 AND col_index = 1) AS date_range,
         max(value) FILTER (WHERE row_index = 2 AND col_index = 1) AS road_name,
         max(value) FILTER (WHERE row_index = 3 AND col_index = 1) AS section,
         max(value) FILTER (WHERE row_index = 4 AND col_index = 1) AS position,
         max(value) FILTER (WHERE row_index = 8 AND col_index = 1) AS d1,
         max(value) FILTER (WHERE row_index = 8 AND col_index = 3) AS d3
  FROM cells WHERE row_index <= 8 GROUP BY source_file, sheet_name
), st AS (
  SELECT *, regexp_extract(date_range, '(\d{4}-\d{2}-\d{2})', 1) AS date_text,
         string_split_regex(position, '[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+') AS parts
  FROM h WHERE station_id IS NOT NULL AND date_range IS NOT NULL AND road_name IS NOT NULL
), stations AS (
  SELECT source_file, sheet_name, station_id, date_range,
         TRY_CAST(strptime(NULLIF(date_text, ''), '%Y-%m-%d') AS DATE) AS date, road_name, section,
         CASE WHEN len(parts) >= 2 AND regexp_matches(parts[1], '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(parts[1] AS DOUBLE) END AS lat,
         CASE WHEN len(parts) >= 2 AND regexp_matches(parts[2], '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(parts[2] AS DOUBLE) END AS lon,
         date_text,
         CASE WHEN contains(d1, 'Kierunek') THEN regexp_replace(replace(d1, 'Kierunek:', ''), '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') END AS d1,
         CASE WHEN contains(d3, 'Kierunek') THEN regexp_replace(replace(d3, 'Kierunek:', ''), '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') END AS d3
  FROM st
), grid AS (
  SELECT source_file, sheet_name, row_index,
         max(value) FILTER (WHERE col_index = 0) AS hour,
         max(value) FILTER (WHERE col_index = 1) AS c1,
         max(value) FILTER (WHERE col_index = 3) AS c3
  FROM cells WHERE row_index >= 9 GROUP BY source_file, sheet_name, row_index
), per_dir AS (
  SELECT g.source_file, g.sheet_name, g.hour, s.*, d.direction, d.count_text
  FROM grid g JOIN stations s USING (source_file, sheet_name),
       LATERAL (SELECT s.d1 AS direction, g.c1 AS count_text UNION ALL SELECT s.d3, g.c3) d
  WHERE regexp_matches(g.hour, '^[0-9]+$') AND d.direction IS NOT NULL AND regexp_matches(d.count_text, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')
), records AS (
  SELECT source_file, sheet_name, 'zdm_apr_real' AS source, station_id,
         CASE WHEN section IS NOT NULL THEN road_name || ' / ' || section ELSE road_name END AS station_name,
         road_name, section, direction, lat, lon,
         CASE WHEN date_text <> '' THEN date_text || ' ' || CASE WHEN length(hour) < 2 THEN lpad(hour, 2, '0') ELSE hour END || ':00:00' END
           AS measurement_time,
         CAST(60 AS INTEGER) AS period_minutes,
         TRY_CAST(trunc(CAST(count_text AS DOUBLE)) AS INTEGER) AS vehicle_count,
         CAST(NULL AS DOUBLE) AS avg_speed_kmh
  FROM per_dir
)
SELECT s.source_file, s.sheet_name, count(r.source) AS records
FROM stations s LEFT JOIN records r USING (source_file, sheet_name)
GROUP BY s.source_file, s.sheet_name
