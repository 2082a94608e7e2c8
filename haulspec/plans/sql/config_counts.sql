-- Trucks per five-column powertrain configuration.
WITH enriched AS (
    SELECT i.vin, i.sales_group, i.fuel_cons_l_per_100km, c.vehicle_model, c.engine_description,
           c.transmission_description, c.rear_axle_ratio_description, c.tire_size_description, c.fin
    FROM vehicle_info i LEFT JOIN vehicle_config c ON c.vin = i.vin
)
SELECT vehicle_model, engine_description, transmission_description, rear_axle_ratio_description,
       tire_size_description, count(DISTINCT vin) AS trucks
FROM enriched GROUP BY ALL
