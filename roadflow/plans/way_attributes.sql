-- Typed road attributes of every way element.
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
)
SELECT id, highway, name, nodes, node_count, maxspeed_raw, estimated_speed_kmh, lanes_raw, lanes, oneway_raw, oneway, bridge, tunnel, has_name, has_maxspeed, has_lanes FROM w
