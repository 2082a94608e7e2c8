-- Rows, trucks, groups and dirty rows of the raw 1-D spectra tables.
SELECT 'weight' AS spectrum,
       (SELECT count(*) FROM weight_spectra) AS rows,
       (SELECT count(*) FROM weight_spectra) - (SELECT count(*) FROM (SELECT DISTINCT * FROM weight_spectra)) AS duplicate_rows,
       (SELECT count(DISTINCT vin) FROM weight_spectra) AS trucks,
       (SELECT count(DISTINCT vin) FROM weight_spectra WHERE vin NOT IN (SELECT vin FROM spectra_outliers)) AS trucks_after,
       (SELECT count(*) FROM (SELECT vin FROM weight_spectra GROUP BY vin HAVING count(DISTINCT sales_group) >= 2)) AS multi_group_trucks,
       (SELECT count(*) FROM weight_spectra WHERE (CASE WHEN regexp_full_match(regexp_replace(x1_interval, '\s', '', 'g'), '[\[(]([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)),([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))[\])]')
             THEN (TRY_CAST(regexp_extract(regexp_replace(x1_interval, '\s', '', 'g'), '[\[(]([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)),', 1) AS DOUBLE)
                 + TRY_CAST(regexp_extract(regexp_replace(x1_interval, '\s', '', 'g'), ',([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))[\])]$', 1) AS DOUBLE)) / 2 END) IS NULL) AS bad_labels,
       (SELECT count(*) FROM weight_spectra WHERE "count" IS NULL) AS null_counts
UNION ALL
SELECT 'gradient' AS spectrum,
       (SELECT count(*) FROM gradient_spectra) AS rows,
       (SELECT count(*) FROM gradient_spectra) - (SELECT count(*) FROM (SELECT DISTINCT * FROM gradient_spectra)) AS duplicate_rows,
       (SELECT count(DISTINCT vin) FROM gradient_spectra) AS trucks,
       (SELECT count(DISTINCT vin) FROM gradient_spectra WHERE vin NOT IN (SELECT vin FROM spectra_outliers)) AS trucks_after,
       (SELECT count(*) FROM (SELECT vin FROM gradient_spectra GROUP BY vin HAVING count(DISTINCT sales_group) >= 2)) AS multi_group_trucks,
       (SELECT count(*) FROM gradient_spectra WHERE (CASE WHEN regexp_full_match(regexp_replace(x1_interval, '\s', '', 'g'), '[\[(]([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)),([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))[\])]')
             THEN (TRY_CAST(regexp_extract(regexp_replace(x1_interval, '\s', '', 'g'), '[\[(]([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)),', 1) AS DOUBLE)
                 + TRY_CAST(regexp_extract(regexp_replace(x1_interval, '\s', '', 'g'), ',([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))[\])]$', 1) AS DOUBLE)) / 2 END) IS NULL) AS bad_labels,
       (SELECT count(*) FROM gradient_spectra WHERE "count" IS NULL) AS null_counts
