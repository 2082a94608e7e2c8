-- Per truck, operating hours and km and the share of each inside the window.
WITH cleaned AS (
    SELECT e.* FROM engine_spectra e
    SEMI JOIN vehicle_info i ON e.vin = i.vin AND e.sales_group = i.sales_group
), d AS (
    SELECT DISTINCT * FROM cleaned
), v AS (
    SELECT vin, ls_config_id, coalesce("count", 0) AS c,
           x1_quantized BETWEEN 850 AND 1950 AND x2_quantized BETWEEN 250 AND 2550 AS inside
    FROM d
), agg AS (
    SELECT vin,
           sum(CASE WHEN ls_config_id = 1 THEN c ELSE 0 END) AS hours,
           sum(CASE WHEN ls_config_id = 2 THEN c ELSE 0 END) AS km,
           sum(CASE WHEN ls_config_id = 1 AND inside THEN c ELSE 0 END) AS wh,
           sum(CASE WHEN ls_config_id = 2 AND inside THEN c ELSE 0 END) AS wk
    FROM v GROUP BY vin
)
SELECT vin, hours, km, CASE WHEN hours <> 0 THEN wh / hours END AS window_hours_share,
       CASE WHEN km <> 0 THEN wk / km END AS window_km_share
FROM agg
