-- Rows of both 1-D spectra whose truck is not on the outlier list.
SELECT 'weight' AS spectrum, vin, sales_group, x1_interval, "count"
FROM weight_spectra WHERE vin NOT IN (SELECT vin FROM spectra_outliers)
UNION ALL
SELECT 'gradient' AS spectrum, vin, sales_group, x1_interval, "count"
FROM gradient_spectra WHERE vin NOT IN (SELECT vin FROM spectra_outliers)
