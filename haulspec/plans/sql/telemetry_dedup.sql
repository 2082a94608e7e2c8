-- Each telemetry sample once.
SELECT DISTINCT * FROM telemetry
