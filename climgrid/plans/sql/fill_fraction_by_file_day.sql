WITH cur AS (
    SELECT uri, variable, day, y, x, raw, fill_value, loaded_at
    FROM (SELECT *, row_number() OVER (
              PARTITION BY uri, variable, day, y, x
              ORDER BY loaded_at DESC, raw DESC, fill_value DESC) AS rn
          FROM cell_values WHERE TRUE)
    WHERE rn = 1)
SELECT uri, variable, day, count(*) AS n_cells,
       count(CASE WHEN fill_value IS NOT NULL AND raw::FLOAT = fill_value::FLOAT THEN 1 END) AS n_fill,
       count(CASE WHEN lower(CAST(raw AS VARCHAR)) IN ('nan', '-nan') THEN 1 END) AS n_nan,
       count(CASE WHEN fill_value IS NOT NULL AND raw::FLOAT = fill_value::FLOAT THEN 1 END) / count(*) AS fill_fraction
FROM cur GROUP BY uri, variable, day
