WITH flen AS (
    SELECT uri, variable, n_days FROM (
        SELECT uri, name AS variable, shape[1] AS n_days,
               row_number() OVER (PARTITION BY uri, name ORDER BY ordinal) AS rn
        FROM nc_variables) WHERE rn = 1), cur AS (
    SELECT uri, variable, day, y, x, raw, fill_value, loaded_at
    FROM (SELECT *, row_number() OVER (
              PARTITION BY uri, variable, day, y, x
              ORDER BY loaded_at DESC, raw DESC, fill_value DESC) AS rn
          FROM cell_values WHERE TRUE)
    WHERE rn = 1),
c AS (SELECT cu.*, COALESCE(fl.n_days, CASE WHEN TRY_CAST(NULLIF(regexp_extract(cu.uri, '_(2[01][0-9]{2}).', 1), '') AS INTEGER) IS NULL THEN 366
        WHEN (TRY_CAST(NULLIF(regexp_extract(cu.uri, '_(2[01][0-9]{2}).', 1), '') AS INTEGER) % 4 = 0 AND TRY_CAST(NULLIF(regexp_extract(cu.uri, '_(2[01][0-9]{2}).', 1), '') AS INTEGER) % 100 <> 0) OR TRY_CAST(NULLIF(regexp_extract(cu.uri, '_(2[01][0-9]{2}).', 1), '') AS INTEGER) % 400 = 0 THEN 366 ELSE 365 END) AS n_len FROM cur cu
      LEFT JOIN flen fl ON fl.uri = cu.uri AND fl.variable = cu.variable)
SELECT uri, variable, day, y, x, raw, fill_value, CASE WHEN fill_value IS NOT NULL AND raw::FLOAT = fill_value::FLOAT THEN NULL ELSE raw END AS value, TRY_CAST(NULLIF(regexp_extract(uri, '_(2[01][0-9]{2}).', 1), '') AS INTEGER) AS year, loaded_at
FROM c WHERE x BETWEEN 0 AND 1439 AND y BETWEEN 0 AND 719 AND day >= 0 AND day < n_len AND NOT lower(CAST(raw AS VARCHAR)) IN ('nan', '-nan')
