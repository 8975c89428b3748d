-- Counter CSV rows of files with every required column, typed and keyed.
WITH f AS (
  SELECT source_file, count(source) AS n_source, count(station_id) AS n_station_id, count(station_name) AS n_station_name, count(road_name) AS n_road_name, count(direction) AS n_direction, count(lat) AS n_lat, count(lon) AS n_lon, count(measurement_time) AS n_measurement_time, count(period_minutes) AS n_period_minutes, count(vehicle_count) AS n_vehicle_count, count(avg_speed_kmh) AS n_avg_speed_kmh FROM meter_csv GROUP BY source_file
), ok AS (SELECT source_file FROM f WHERE n_source > 0 AND n_station_id > 0 AND n_station_name > 0 AND n_road_name > 0 AND n_direction > 0 AND n_lat > 0 AND n_lon > 0 AND n_measurement_time > 0 AND n_period_minutes > 0 AND n_vehicle_count > 0 AND n_avg_speed_kmh > 0)
SELECT source_file, line_no, station_id || ':' || measurement_time AS msg_key, source, station_id, station_name, road_name, direction, TRY_CAST(lat AS DOUBLE) AS lat, TRY_CAST(lon AS DOUBLE) AS lon, measurement_time, CASE WHEN regexp_matches(period_minutes, '^[\t\n\x0B\f\r ]*[+-]?[0-9]+[\t\n\x0B\f\r ]*$') THEN TRY_CAST(period_minutes AS INTEGER) END AS period_minutes, CASE WHEN regexp_matches(vehicle_count, '^[\t\n\x0B\f\r ]*[+-]?[0-9]+[\t\n\x0B\f\r ]*$') THEN TRY_CAST(vehicle_count AS INTEGER) END AS vehicle_count, TRY_CAST(avg_speed_kmh AS DOUBLE) AS avg_speed_kmh
FROM meter_csv WHERE source_file IN (SELECT source_file FROM ok)
