-- Elements, nodes and ways per response.
SELECT response_id, count(*) AS elements, count_if(element_type = 'node') AS nodes, count_if(element_type = 'way') AS ways
FROM osm_elements GROUP BY response_id
