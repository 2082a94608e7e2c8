-- Weight, gradient and engine spectra per truck from de-duplicated valid samples.
WITH d AS (
    SELECT DISTINCT * FROM telemetry
), c AS (
    SELECT 'weight' AS spectrum, vin, floor(weight_kg / 1000) * 1000 AS x1_lo, CAST(NULL AS DOUBLE) AS x2_lo, distance_km AS v
    FROM d WHERE distance_km >= 0 AND weight_kg > 0
    UNION ALL
    SELECT 'gradient', vin, floor(grade_pct), CAST(NULL AS DOUBLE), distance_km
    FROM d WHERE distance_km >= 0 AND grade_pct IS NOT NULL
    UNION ALL
    SELECT 'engine_mileage', vin, floor(engine_speed_rpm / 50) * 50, floor(torque_nm / 50) * 50, distance_km
    FROM d WHERE distance_km >= 0 AND engine_speed_rpm <> 65535 AND torque_nm IS NOT NULL
    UNION ALL
    SELECT 'engine_time', vin, floor(engine_speed_rpm / 50) * 50, floor(torque_nm / 50) * 50, 1.0
    FROM d WHERE engine_speed_rpm <> 65535 AND torque_nm IS NOT NULL
)
SELECT spectrum, vin, x1_lo, x2_lo, sum(v) AS "count" FROM c GROUP BY spectrum, vin, x1_lo, x2_lo
