-- Engine maps with measured ranges and data quality.
SELECT engine_map_name, count(*) AS points,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM fuel_map_points d WHERE d.engine_map_name = p.engine_map_name)) AS distinct_points,
       count(*) FILTER (WHERE spec_fuel_cons IS NULL) AS null_sfc,
       min(engine_speed) AS min_speed, max(engine_speed) AS max_speed,
       min(torque) AS min_torque, max(torque) AS max_torque,
       min(spec_fuel_cons) AS min_sfc, max(spec_fuel_cons) AS max_sfc
FROM fuel_map_points p GROUP BY engine_map_name
