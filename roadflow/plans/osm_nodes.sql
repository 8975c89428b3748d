-- Node positions, one row per node element.
SELECT element_id AS id, lat, lon FROM osm_elements WHERE element_type = 'node'
