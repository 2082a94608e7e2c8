-- Dense per-truck probabilities on the fixed 10-bin road-gradient grid.
WITH kept AS (
    SELECT DISTINCT * FROM gradient_spectra WHERE vin NOT IN (SELECT vin FROM spectra_outliers)
), parsed AS (
    SELECT vin, CASE WHEN regexp_full_match(regexp_replace(x1_interval, '\s', '', 'g'), '[\[(]([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)),([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))[\])]')
             THEN (TRY_CAST(regexp_extract(regexp_replace(x1_interval, '\s', '', 'g'), '[\[(]([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)),', 1) AS DOUBLE)
                 + TRY_CAST(regexp_extract(regexp_replace(x1_interval, '\s', '', 'g'), ',([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))[\])]$', 1) AS DOUBLE)) / 2 END AS centre, coalesce("count", 0) AS km FROM kept
), grid AS (
    SELECT k, 0.5 + 1.0 * k AS bin_center FROM range(10) t(k)
), on_grid AS (
    SELECT p.vin, g.bin_center, p.km FROM parsed p JOIN grid g ON p.centre = g.bin_center
), totals AS (
    SELECT vin, sum(km) AS total FROM on_grid GROUP BY vin HAVING sum(km) > 0
), mass AS (
    SELECT vin, bin_center, sum(km) AS m FROM on_grid GROUP BY vin, bin_center
)
SELECT t.vin, g.bin_center, coalesce(m.m, 0) / t.total AS p
FROM totals t CROSS JOIN grid g
LEFT JOIN mass m ON m.vin = t.vin AND m.bin_center = g.bin_center
