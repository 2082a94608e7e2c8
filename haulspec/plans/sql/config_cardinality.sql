-- Distinct values of each description column of the enriched fleet table.
WITH enriched AS (
    SELECT i.vin, i.sales_group, i.fuel_cons_l_per_100km, c.vehicle_model, c.engine_description,
           c.transmission_description, c.rear_axle_ratio_description, c.tire_size_description, c.fin
    FROM vehicle_info i LEFT JOIN vehicle_config c ON c.vin = i.vin
)
SELECT 'vehicle_model' AS column_name, count(DISTINCT vehicle_model) + max(CASE WHEN vehicle_model IS NULL THEN 1 ELSE 0 END) AS distinct_values, bool_or(vehicle_model IS NULL) AS has_null FROM enriched
UNION ALL
SELECT 'engine_description' AS column_name, count(DISTINCT engine_description) + max(CASE WHEN engine_description IS NULL THEN 1 ELSE 0 END) AS distinct_values, bool_or(engine_description IS NULL) AS has_null FROM enriched
UNION ALL
SELECT 'transmission_description' AS column_name, count(DISTINCT transmission_description) + max(CASE WHEN transmission_description IS NULL THEN 1 ELSE 0 END) AS distinct_values, bool_or(transmission_description IS NULL) AS has_null FROM enriched
UNION ALL
SELECT 'rear_axle_ratio_description' AS column_name, count(DISTINCT rear_axle_ratio_description) + max(CASE WHEN rear_axle_ratio_description IS NULL THEN 1 ELSE 0 END) AS distinct_values, bool_or(rear_axle_ratio_description IS NULL) AS has_null FROM enriched
UNION ALL
SELECT 'tire_size_description' AS column_name, count(DISTINCT tire_size_description) + max(CASE WHEN tire_size_description IS NULL THEN 1 ELSE 0 END) AS distinct_values, bool_or(tire_size_description IS NULL) AS has_null FROM enriched
UNION ALL
SELECT 'fin' AS column_name, count(DISTINCT fin) + max(CASE WHEN fin IS NULL THEN 1 ELSE 0 END) AS distinct_values, bool_or(fin IS NULL) AS has_null FROM enriched
