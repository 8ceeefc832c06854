WITH flen AS (
    SELECT uri, variable, n_days FROM (
        SELECT uri, name AS variable, shape[1] AS n_days,
               row_number() OVER (PARTITION BY uri, name ORDER BY ordinal) AS rn
        FROM nc_variables) WHERE rn = 1),
c AS (SELECT cv.*, COALESCE(fl.n_days, CASE WHEN TRY_CAST(NULLIF(regexp_extract(cv.uri, '_(2[01][0-9]{2}).', 1), '') AS INTEGER) IS NULL THEN 366
        WHEN (TRY_CAST(NULLIF(regexp_extract(cv.uri, '_(2[01][0-9]{2}).', 1), '') AS INTEGER) % 4 = 0 AND TRY_CAST(NULLIF(regexp_extract(cv.uri, '_(2[01][0-9]{2}).', 1), '') AS INTEGER) % 100 <> 0) OR TRY_CAST(NULLIF(regexp_extract(cv.uri, '_(2[01][0-9]{2}).', 1), '') AS INTEGER) % 400 = 0 THEN 366 ELSE 365 END) AS n_len FROM cell_values cv
      LEFT JOIN flen fl ON fl.uri = cv.uri AND fl.variable = cv.variable),
r AS (SELECT *, CASE WHEN NOT (x BETWEEN 0 AND 1439 AND y BETWEEN 0 AND 719) THEN 'off_grid'
                     WHEN day < 0 OR day >= n_len THEN 'day_out_of_range'
                     WHEN lower(CAST(raw AS VARCHAR)) IN ('nan', '-nan') THEN 'nan_value' END AS reason FROM c)
SELECT uri, variable, day, y, x, raw, loaded_at, reason FROM r WHERE reason IS NOT NULL
