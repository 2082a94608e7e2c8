-- Per event day: samples, samples over a day late and the largest delay.
WITH d AS (
    SELECT DISTINCT * FROM telemetry
), x AS (
    SELECT (DATE '1970-01-01' + CAST(floor(epoch(ts) / 86400) AS INTEGER)) AS day, (epoch_us(received_at) - epoch_us(ts)) / 1e6 AS delay FROM d
)
SELECT day, count(*) AS rows, count(*) FILTER (WHERE delay > 86400) AS rows_late_1d, max(delay) AS max_delay_s
FROM x GROUP BY day
