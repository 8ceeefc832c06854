WITH hfill AS (
    SELECT uri, variable, ordinal, dtype, shape[1] AS n_days,
           TRY_CAST(trim(split_part(fill_text, ',', 1)) AS DOUBLE)::FLOAT AS fill_value
    FROM (SELECT uri, name AS variable, ordinal, dtype, shape,
                 list_filter(attrs, lambda a: a.name = '_FillValue')[1].value AS fill_text,
                 row_number() OVER (PARTITION BY uri ORDER BY ordinal) AS rn
          FROM nc_variables WHERE name IN ('tasmin', 'tasmax', 'pr'))
    WHERE rn = 1)
SELECT uri, ordinal, variable, dtype, n_days, fill_value FROM hfill
