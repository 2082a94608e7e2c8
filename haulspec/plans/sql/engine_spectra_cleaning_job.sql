-- Engine-spectra rows whose truck and sales group agree with the fleet table.
WITH cleaned AS (
    SELECT e.* FROM engine_spectra e
    SEMI JOIN vehicle_info i ON e.vin = i.vin AND e.sales_group = i.sales_group
)
SELECT * FROM cleaned
