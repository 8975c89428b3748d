-- Available and missing counts and share per attribute.
WITH w AS (
  SELECT element_id AS id, response_id, tags['highway'] AS highway, tags['name'] AS name, nodes,
         CAST(len(nodes) AS INTEGER) AS node_count, tags['maxspeed'] AS maxspeed_raw,
         CAST(coalesce(TRY_CAST(regexp_extract(tags['maxspeed'], '(\d+)', 1) AS DOUBLE),
                  CASE tags['highway'] WHEN 'motorway' THEN 100 WHEN 'trunk' THEN 80 WHEN 'primary' THEN 60
                       WHEN 'secondary' THEN 50 WHEN 'tertiary' THEN 40 ELSE 30 END) AS DOUBLE) AS estimated_speed_kmh,
         tags['lanes'] AS lanes_raw,
         CAST(coalesce(TRY_CAST(regexp_extract(tags['lanes'], '(\d+)', 1) AS INTEGER), 1) AS INTEGER) AS lanes,
         tags['oneway'] AS oneway_raw,
         coalesce(lower(trim(tags['oneway'])) IN ('yes', 'true', '1'), false) AS oneway,
         tags['bridge'] AS bridge, tags['tunnel'] AS tunnel,
         (tags['name'] IS NOT NULL AND length(trim(tags['name'])) > 0) AS has_name,
         tags['maxspeed'] IS NOT NULL AS has_maxspeed, tags['lanes'] IS NOT NULL AS has_lanes
  FROM osm_elements WHERE element_type = 'way'
), ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY id ORDER BY response_id DESC, highway DESC NULLS LAST, name DESC NULLS LAST,
      nodes DESC NULLS LAST, node_count DESC NULLS LAST, maxspeed_raw DESC NULLS LAST,
      estimated_speed_kmh DESC NULLS LAST, lanes_raw DESC NULLS LAST, lanes DESC NULLS LAST,
      oneway_raw DESC NULLS LAST, oneway DESC NULLS LAST, bridge DESC NULLS LAST, tunnel DESC NULLS LAST,
      has_name DESC NULLS LAST, has_maxspeed DESC NULLS LAST, has_lanes DESC NULLS LAST) AS rn
  FROM w
), d AS (
  SELECT id, highway, name, nodes, node_count, maxspeed_raw, estimated_speed_kmh, lanes_raw, lanes, oneway_raw, oneway, bridge, tunnel, has_name, has_maxspeed, has_lanes FROM ranked WHERE rn = 1
), f AS (
  SELECT * REPLACE ((name IS NOT NULL AND regexp_replace(name, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') <> '') AS has_name, (maxspeed_raw IS NOT NULL AND regexp_replace(maxspeed_raw, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') <> '') AS has_maxspeed,
         (lanes_raw IS NOT NULL AND regexp_replace(lanes_raw, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') <> '') AS has_lanes) FROM d
), n AS (SELECT count(*) AS n, count_if(has_name) AS a_name, count_if(has_maxspeed) AS a_max, count_if(has_lanes) AS a_lanes FROM f)
SELECT 'name' AS attribute, a_name AS available_count, n - a_name AS missing_count, round_even(CAST(a_name AS DOUBLE) / n * 10000, 0) / 100 AS available_percent FROM n
UNION ALL SELECT 'maxspeed', a_max, n - a_max, round_even(CAST(a_max AS DOUBLE) / n * 10000, 0) / 100 FROM n
UNION ALL SELECT 'lanes', a_lanes, n - a_lanes, round_even(CAST(a_lanes AS DOUBLE) / n * 10000, 0) / 100 FROM n
UNION ALL SELECT 'oneway', n, 0, 100.0 FROM n
