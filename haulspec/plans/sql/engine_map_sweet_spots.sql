-- Most fuel-efficient cell of each power level of each map.
WITH pts AS (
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
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY engine_map, power_level ORDER BY sfc, rpm_bin, torque_bin) AS rn,
           count(*) OVER (PARTITION BY engine_map, power_level) AS cells
    FROM levels2
)
SELECT engine_map, power_level, rpm_bin, torque_bin, sfc, cells FROM ranked WHERE rn = 1
