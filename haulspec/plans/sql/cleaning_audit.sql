-- Trucks per sales group before and after cleaning and in the fleet table.
WITH cleaned AS (
    SELECT e.* FROM engine_spectra e
    SEMI JOIN vehicle_info i ON e.vin = i.vin AND e.sales_group = i.sales_group
), b AS (
    SELECT sales_group, count(DISTINCT vin) AS n FROM engine_spectra GROUP BY sales_group
), a AS (
    SELECT sales_group, count(DISTINCT vin) AS n FROM cleaned GROUP BY sales_group
), i AS (
    SELECT sales_group, count(DISTINCT vin) AS n FROM vehicle_info GROUP BY sales_group
), g AS (
    SELECT sales_group FROM b UNION SELECT sales_group FROM i
)
SELECT g.sales_group, coalesce(b.n, 0) AS trucks_before, coalesce(a.n, 0) AS trucks_after,
       coalesce(i.n, 0) AS trucks_info, coalesce(a.n, 0) = coalesce(i.n, 0) AS matches
FROM g LEFT JOIN b ON b.sales_group = g.sales_group LEFT JOIN a ON a.sales_group = g.sales_group
LEFT JOIN i ON i.sales_group = g.sales_group
