-- Stand-in features of trucks with measured fuel use.
WITH w_kept AS (
    SELECT DISTINCT * FROM weight_spectra WHERE vin NOT IN (SELECT vin FROM spectra_outliers)
), w_parsed AS (
    SELECT vin, CASE WHEN regexp_full_match(regexp_replace(x1_interval, '\s', '', 'g'), '[\[(]([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)),([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))[\])]')
             THEN TRY_CAST(regexp_extract(regexp_replace(x1_interval, '\s', '', 'g'), '[\[(]([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)),', 1) AS DOUBLE) END AS lo, CASE WHEN regexp_full_match(regexp_replace(x1_interval, '\s', '', 'g'), '[\[(]([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)),([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))[\])]')
             THEN (TRY_CAST(regexp_extract(regexp_replace(x1_interval, '\s', '', 'g'), '[\[(]([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)),', 1) AS DOUBLE)
                 + TRY_CAST(regexp_extract(regexp_replace(x1_interval, '\s', '', 'g'), ',([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))[\])]$', 1) AS DOUBLE)) / 2 END AS centre, coalesce("count", 0) AS km FROM w_kept
), w_grid AS (
    SELECT k, 12500.0 + 1000.0 * k AS bin_center FROM range(38) t(k)
), w_on_grid AS (
    SELECT p.vin, g.k, g.bin_center, p.km FROM w_parsed p JOIN w_grid g ON p.centre = g.bin_center
), w_tot AS (
    SELECT vin, sum(km) AS total FROM w_on_grid GROUP BY vin HAVING sum(km) > 0
), w_mass AS (
    SELECT vin, k, sum(km) AS m FROM w_on_grid GROUP BY vin, k
), w_probs AS (
    SELECT t.vin, g.k, g.bin_center, coalesce(m.m, 0) / t.total AS p
    FROM w_tot t CROSS JOIN w_grid g LEFT JOIN w_mass m ON m.vin = t.vin AND m.k = g.k
), w_cdf AS (
    SELECT vin, k, bin_center,
           sum(p) OVER (PARTITION BY vin ORDER BY k ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cdf
    FROM w_probs
), g_kept AS (
    SELECT DISTINCT * FROM gradient_spectra WHERE vin NOT IN (SELECT vin FROM spectra_outliers)
), g_parsed AS (
    SELECT vin, CASE WHEN regexp_full_match(regexp_replace(x1_interval, '\s', '', 'g'), '[\[(]([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)),([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))[\])]')
             THEN TRY_CAST(regexp_extract(regexp_replace(x1_interval, '\s', '', 'g'), '[\[(]([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)),', 1) AS DOUBLE) END AS lo, CASE WHEN regexp_full_match(regexp_replace(x1_interval, '\s', '', 'g'), '[\[(]([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)),([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))[\])]')
             THEN (TRY_CAST(regexp_extract(regexp_replace(x1_interval, '\s', '', 'g'), '[\[(]([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)),', 1) AS DOUBLE)
                 + TRY_CAST(regexp_extract(regexp_replace(x1_interval, '\s', '', 'g'), ',([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))[\])]$', 1) AS DOUBLE)) / 2 END AS centre, coalesce("count", 0) AS km FROM g_kept
), g_grid AS (
    SELECT k, 0.5 + 1.0 * k AS bin_center FROM range(10) t(k)
), g_on_grid AS (
    SELECT p.vin, g.k, g.bin_center, p.km FROM g_parsed p JOIN g_grid g ON p.centre = g.bin_center
), g_tot AS (
    SELECT vin, sum(km) AS total FROM g_on_grid GROUP BY vin HAVING sum(km) > 0
), g_mass AS (
    SELECT vin, k, sum(km) AS m FROM g_on_grid GROUP BY vin, k
), g_probs AS (
    SELECT t.vin, g.k, g.bin_center, coalesce(m.m, 0) / t.total AS p
    FROM g_tot t CROSS JOIN g_grid g LEFT JOIN g_mass m ON m.vin = t.vin AND m.k = g.k
), g_cdf AS (
    SELECT vin, k, bin_center,
           sum(p) OVER (PARTITION BY vin ORDER BY k ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cdf
    FROM g_probs
), wm AS (
    SELECT vin, sum(p * bin_center) / 1000 AS w1,
           sum(CASE WHEN bin_center >= 30500 THEN p ELSE 0 END) AS w3
    FROM w_probs GROUP BY vin
), ws AS (
    SELECT p.vin, sqrt(sum(p.p * pow(p.bin_center / 1000 - m.w1, 2))) AS w2
    FROM w_probs p JOIN wm m ON m.vin = p.vin GROUP BY p.vin
), gm AS (
    SELECT vin, sum(p * bin_center) AS g1,
           sum(CASE WHEN bin_center >= 3.5 THEN p ELSE 0 END) AS g3
    FROM g_probs GROUP BY vin
), gs AS (
    SELECT p.vin, sqrt(sum(p.p * pow(p.bin_center - m.g1, 2))) AS g2
    FROM g_probs p JOIN gm m ON m.vin = p.vin GROUP BY p.vin
), standin AS (
    SELECT wm.vin, wm.w1, ws.w2, wm.w3, gm.g1, gs.g2, gm.g3
    FROM wm JOIN ws ON ws.vin = wm.vin JOIN gm ON gm.vin = wm.vin JOIN gs ON gs.vin = wm.vin
)
SELECT s.vin, i.sales_group, s.w1, s.w2, s.w3, s.g1, s.g2, s.g3, i.fuel_cons_l_per_100km
FROM standin s JOIN vehicle_info i ON i.vin = s.vin
WHERE i.fuel_cons_l_per_100km IS NOT NULL
