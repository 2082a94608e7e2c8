-- Mean km per (torque, speed) cell of one truck's raw mileage spectrum.
WITH r AS (
    SELECT DISTINCT * FROM engine_spectra
    WHERE vin = 'QX9TR029900000001' AND ls_config_id = 2 AND "count" IS NOT NULL
), m AS (
    SELECT x2_quantized, x1_quantized, avg("count") AS km FROM r GROUP BY ALL
)
SELECT t.x2_quantized, s.x1_quantized, coalesce(m.km, 0.0) AS km
FROM (SELECT DISTINCT x2_quantized FROM r) t CROSS JOIN (SELECT DISTINCT x1_quantized FROM r) s
LEFT JOIN m ON m.x2_quantized = t.x2_quantized AND m.x1_quantized = s.x1_quantized
