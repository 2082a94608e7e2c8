-- Per truck: rows, re-sent copies, quarantined and valid samples.
WITH d AS (
    SELECT vin, ts, received_at, weight_kg, grade_pct, engine_speed_rpm, torque_nm, distance_km,
           count(*) AS copies
    FROM telemetry GROUP BY ALL
), q AS (
    SELECT vin, copies,
           (weight_kg IS NULL OR grade_pct IS NULL OR engine_speed_rpm IS NULL OR torque_nm IS NULL
            OR distance_km IS NULL OR weight_kg = 0 OR engine_speed_rpm = 65535 OR distance_km < 0) AS bad
    FROM d
)
SELECT vin, sum(copies) AS rows_total, sum(copies - 1) AS rows_duplicate,
       count(*) FILTER (WHERE bad) AS rows_quarantined, count(*) FILTER (WHERE NOT bad) AS rows_valid
FROM q GROUP BY vin
