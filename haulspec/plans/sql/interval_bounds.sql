-- Every distinct 1-D bin label parsed into bounds, centre and integer lower bound.
WITH labels AS (
    SELECT x1_interval FROM weight_spectra
    UNION
    SELECT x1_interval FROM gradient_spectra
), stripped AS (
    SELECT x1_interval, regexp_replace(x1_interval, '\s', '', 'g') AS s FROM labels
), parsed AS (
    SELECT
        x1_interval,
        CASE WHEN regexp_full_match(s, '[\[(]([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)),([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))[\])]')
             THEN TRY_CAST(regexp_extract(s, '[\[(]([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)),', 1) AS DOUBLE) END AS lo,
        CASE WHEN regexp_full_match(s, '[\[(]([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)),([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))[\])]')
             THEN TRY_CAST(regexp_extract(s, ',([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))[\])]$', 1) AS DOUBLE) END AS hi,
        CASE WHEN regexp_matches(x1_interval, '^\[[0-9]+,')
             THEN TRY_CAST(regexp_extract(x1_interval, '^\[([0-9]+),', 1) AS INTEGER) END AS lo_int
    FROM stripped
)
SELECT x1_interval, lo, hi, (lo + hi) / 2 AS centre, lo_int FROM parsed
