-- Size, range and zero distances of both pair tables.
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
), w_pairs AS (
    SELECT a.vin AS vin_a, b.vin AS vin_b, sum(abs(a.cdf - b.cdf)) * 1000.0 AS w1
    FROM w_cdf a JOIN w_cdf b ON a.k = b.k AND a.vin < b.vin
    GROUP BY a.vin, b.vin
), g_pairs AS (
    SELECT a.vin AS vin_a, b.vin AS vin_b, sum(abs(a.cdf - b.cdf)) * 1.0 AS w1
    FROM g_cdf a JOIN g_cdf b ON a.k = b.k AND a.vin < b.vin
    GROUP BY a.vin, b.vin
)
SELECT 'weight' AS spectrum, (SELECT count(*) FROM w_tot) AS trucks, count(*) AS pairs,
       min(w1) AS min_w1, max(w1) AS max_w1, avg(w1) AS mean_w1, count(*) FILTER (WHERE w1 = 0) AS zero_pairs
FROM w_pairs
UNION ALL
SELECT 'gradient', (SELECT count(*) FROM g_tot), count(*), min(w1), max(w1), avg(w1),
       count(*) FILTER (WHERE w1 = 0)
FROM g_pairs
