-- Ways of the main classes plus every node they reference.
WITH w AS (
  SELECT * FROM osm_elements WHERE element_type = 'way' AND tags['highway'] IN ('primary', 'secondary', 'tertiary')
), used AS (SELECT DISTINCT unnest(nodes) AS element_id FROM w)
SELECT response_id, element_type, element_id, lat, lon, nodes, tags FROM w
UNION ALL
SELECT response_id, element_type, element_id, lat, lon, nodes, tags FROM osm_elements
WHERE element_type = 'node' AND element_id IN (SELECT element_id FROM used)
