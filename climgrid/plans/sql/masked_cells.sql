WITH hfill AS (
    SELECT uri, variable, ordinal, dtype, shape[1] AS n_days,
           TRY_CAST(trim(split_part(fill_text, ',', 1)) AS DOUBLE)::FLOAT AS fill_value
    FROM (SELECT uri, name AS variable, ordinal, dtype, shape,
                 list_filter(attrs, lambda a: a.name = '_FillValue')[1].value AS fill_text,
                 row_number() OVER (PARTITION BY uri ORDER BY ordinal) AS rn
          FROM nc_variables WHERE name IN ('tasmin', 'tasmax', 'pr'))
    WHERE rn = 1), cur AS (
    SELECT uri, variable, day, y, x, raw, fill_value, loaded_at
    FROM (SELECT *, row_number() OVER (
              PARTITION BY uri, variable, day, y, x
              ORDER BY loaded_at DESC, raw DESC, fill_value DESC) AS rn
          FROM cell_values WHERE TRUE)
    WHERE rn = 1)
SELECT c.uri, c.variable, c.day, c.y, c.x, c.raw, h.fill_value AS header_fill,
       CASE WHEN h.fill_value IS NOT NULL AND c.raw::FLOAT = h.fill_value::FLOAT THEN NULL ELSE c.raw END AS value
FROM cur c JOIN hfill h ON c.uri = h.uri
