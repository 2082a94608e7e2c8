-- Mean mileage share per engine cell for each sales group.
WITH cleaned AS (
    SELECT e.* FROM engine_spectra e
    SEMI JOIN vehicle_info i ON e.vin = i.vin AND e.sales_group = i.sales_group
), pts AS (
    SELECT DISTINCT engine_map_name AS engine_map, engine_speed, torque, spec_fuel_cons FROM fuel_map_points
), lim AS (
    SELECT engine_map, CAST(ceil(max(engine_speed) / 50) AS INTEGER) AS n_rpm,
           CAST(ceil(max(torque) / 50) AS INTEGER) AS n_torque
    FROM pts GROUP BY engine_map
), rpm_axis AS (
    SELECT engine_map, n_torque, unnest(range(0, n_rpm)) * 50 AS rpm_bin FROM lim
), cells AS (
    SELECT engine_map, rpm_bin, unnest(range(0, n_torque)) * 50 AS torque_bin FROM rpm_axis
), means AS (
    SELECT engine_map, CAST(floor(engine_speed / 50) * 50 AS INTEGER) AS rpm_bin,
           CAST(floor(torque / 50) * 50 AS INTEGER) AS torque_bin, avg(spec_fuel_cons) AS sfc
    FROM pts WHERE spec_fuel_cons IS NOT NULL GROUP BY ALL
), raw_grid AS (
    SELECT c.engine_map, CAST(c.rpm_bin AS INTEGER) AS rpm_bin, CAST(c.torque_bin AS INTEGER) AS torque_bin, m.sfc
    FROM cells c LEFT JOIN means m
      ON m.engine_map = c.engine_map AND m.rpm_bin = c.rpm_bin AND m.torque_bin = c.torque_bin
), along_rpm AS (
    SELECT engine_map, rpm_bin, torque_bin, sfc,
      last_value(CASE WHEN sfc IS NOT NULL THEN rpm_bin END IGNORE NULLS) OVER (PARTITION BY engine_map, torque_bin ORDER BY rpm_bin ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pp,
      last_value(sfc IGNORE NULLS) OVER (PARTITION BY engine_map, torque_bin ORDER BY rpm_bin ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pv,
      first_value(CASE WHEN sfc IS NOT NULL THEN rpm_bin END IGNORE NULLS) OVER (PARTITION BY engine_map, torque_bin ORDER BY rpm_bin ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS np,
      first_value(sfc IGNORE NULLS) OVER (PARTITION BY engine_map, torque_bin ORDER BY rpm_bin ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS nv
    FROM raw_grid
), filled_rpm AS (
    SELECT engine_map, rpm_bin, torque_bin,
      CASE WHEN sfc IS NOT NULL THEN sfc
           WHEN pv IS NOT NULL AND nv IS NOT NULL THEN (nv - pv) / (np - pp) * (rpm_bin - pp) + pv
           WHEN pv IS NOT NULL THEN pv END AS sfc
    FROM along_rpm
), along_torque AS (
    SELECT engine_map, rpm_bin, torque_bin, sfc,
      last_value(CASE WHEN sfc IS NOT NULL THEN torque_bin END IGNORE NULLS) OVER (PARTITION BY engine_map, rpm_bin ORDER BY torque_bin ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pp,
      last_value(sfc IGNORE NULLS) OVER (PARTITION BY engine_map, rpm_bin ORDER BY torque_bin ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pv,
      first_value(CASE WHEN sfc IS NOT NULL THEN torque_bin END IGNORE NULLS) OVER (PARTITION BY engine_map, rpm_bin ORDER BY torque_bin ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS np,
      first_value(sfc IGNORE NULLS) OVER (PARTITION BY engine_map, rpm_bin ORDER BY torque_bin ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS nv
    FROM filled_rpm
), grid AS (
    SELECT engine_map, rpm_bin, torque_bin,
      CASE WHEN sfc IS NOT NULL THEN sfc
           WHEN pv IS NOT NULL AND nv IS NOT NULL THEN (nv - pv) / (np - pp) * (torque_bin - pp) + pv
           WHEN pv IS NOT NULL THEN pv END AS sfc
    FROM along_torque
), map_long AS (
    SELECT * FROM grid WHERE rpm_bin BETWEEN 850 AND 2000 AND torque_bin >= 250 AND sfc IS NOT NULL
), levels AS (
    SELECT engine_map, rpm_bin, torque_bin, sfc,
           (rpm_bin + 25.0) * (torque_bin + 25.0) * (2 * pi()) / 60000.0 AS power_kw
    FROM map_long
), levels2 AS (
    SELECT *, CAST(floor(power_kw / 10) * 10 AS INTEGER) AS power_level FROM levels
), sweet AS (
    SELECT engine_map, power_level, min(sfc) AS sweet_sfc FROM levels2 GROUP BY ALL
), pen0 AS (
    SELECT l.engine_map, l.rpm_bin, l.torque_bin, l.power_level, l.sfc,
           (l.sfc - s.sweet_sfc) / s.sweet_sfc AS penalty
    FROM levels2 l JOIN sweet s ON s.engine_map = l.engine_map AND s.power_level = l.power_level
), pen_range AS (
    SELECT engine_map, min(penalty) AS lo, max(penalty) AS hi FROM pen0 GROUP BY engine_map
), penalty AS (
    SELECT p.*, CASE WHEN r.hi > r.lo THEN (p.penalty - r.lo) / (r.hi - r.lo) ELSE 0.0 END AS norm_penalty
    FROM pen0 p JOIN pen_range r ON r.engine_map = p.engine_map
), win AS (
    SELECT DISTINCT * FROM cleaned
    WHERE ls_config_id = 2 AND x1_quantized BETWEEN 850 AND 1950 AND x2_quantized BETWEEN 250 AND 2550
), top AS (
    SELECT max(x2_quantized) AS t FROM win
), wcells AS (
    SELECT vin, sales_group, x1_quantized, x2_quantized, sum(coalesce("count", 0)) AS km FROM win GROUP BY ALL
), wtot AS (
    SELECT vin, sum(km) AS total FROM wcells GROUP BY vin
), x1s AS (
    SELECT DISTINCT vin, sales_group, x1_quantized FROM wcells
), axis AS (
    SELECT CAST(unnest(range(250, t + 1, 50)) AS INTEGER) AS x2_quantized FROM top
), dense AS (
    SELECT x.vin, x.sales_group, x.x1_quantized, a.x2_quantized, coalesce(c.km, 0) AS "count",
           CASE WHEN x.sales_group IN (3, 4, 9, 11) THEN 'DX13_HP_R2' ELSE 'DX13_TCO_R2' END AS engine_map
    FROM x1s x CROSS JOIN axis a
    LEFT JOIN wcells c ON c.vin = x.vin AND c.x1_quantized = x.x1_quantized AND c.x2_quantized = a.x2_quantized
), ready AS (
    SELECT d.vin, d.sales_group, d.engine_map, d.x1_quantized, d.x2_quantized, d."count",
           CASE WHEN t.total > 0 THEN d."count" / t.total ELSE 0.0 END AS fraction_mileage,
           g.sfc
    FROM dense d JOIN wtot t ON t.vin = d.vin
    LEFT JOIN grid g ON g.engine_map = d.engine_map AND g.rpm_bin = d.x1_quantized
                    AND g.torque_bin = d.x2_quantized AND d.x1_quantized BETWEEN 850 AND 2000
                    AND d.x2_quantized >= 250
), driven AS (
    SELECT * FROM ready WHERE vin IN (SELECT vin FROM ready GROUP BY vin HAVING sum("count") > 0)
), lemp_raw AS (
    SELECT d.vin, d.sales_group, d.engine_map,
           coalesce(sum(CASE WHEN p.norm_penalty IS NOT NULL THEN d.fraction_mileage * p.norm_penalty END), 0.0) AS lemp_raw,
           sum(CASE WHEN p.norm_penalty IS NULL THEN d.fraction_mileage ELSE 0.0 END) AS uncovered
    FROM driven d LEFT JOIN penalty p
      ON p.engine_map = d.engine_map AND p.rpm_bin = d.x1_quantized AND p.torque_bin = d.x2_quantized
    GROUP BY d.vin, d.sales_group, d.engine_map
), lemp AS (
    SELECT r.*, CASE WHEN s.hi > s.lo THEN (r.lemp_raw - s.lo) / (s.hi - s.lo) ELSE 0.0 END AS lemp
    FROM lemp_raw r CROSS JOIN (SELECT min(lemp_raw) AS lo, max(lemp_raw) AS hi FROM lemp_raw) s
), n AS (
    SELECT sales_group, count(DISTINCT vin) AS n FROM driven GROUP BY sales_group
)
SELECT d.sales_group, d.x1_quantized, d.x2_quantized, count(DISTINCT d.vin) AS trucks,
       sum(d.fraction_mileage) / max(n.n) AS mean_fraction
FROM driven d JOIN n ON n.sales_group = d.sales_group
GROUP BY d.sales_group, d.x1_quantized, d.x2_quantized
