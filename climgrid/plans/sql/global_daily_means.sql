WITH cur AS (
    SELECT uri, variable, day, y, x, raw, fill_value, loaded_at
    FROM (SELECT *, row_number() OVER (
              PARTITION BY uri, variable, day, y, x
              ORDER BY loaded_at DESC, raw DESC, fill_value DESC) AS rn
          FROM cell_values WHERE TRUE)
    WHERE rn = 1), vc AS (SELECT uri, variable, day, y, x, raw, fill_value, CASE WHEN fill_value IS NOT NULL AND raw::FLOAT = fill_value::FLOAT THEN NULL ELSE raw END AS value FROM cur WHERE x BETWEEN 0 AND 1439 AND y BETWEEN 0 AND 719)
SELECT uri, variable, day, count(*) AS n_cells, count(CASE WHEN (value IS NOT NULL AND lower(CAST(value AS VARCHAR)) NOT IN ('nan', '-nan')) THEN value::DOUBLE END) AS n_values,
       sum(cos(radians(y / 4.0 - 89.875)) * CASE WHEN (value IS NOT NULL AND lower(CAST(value AS VARCHAR)) NOT IN ('nan', '-nan')) THEN value::DOUBLE END) / sum(CASE WHEN (value IS NOT NULL AND lower(CAST(value AS VARCHAR)) NOT IN ('nan', '-nan')) THEN cos(radians(y / 4.0 - 89.875)) END) AS weighted_mean,
       min(CASE WHEN (value IS NOT NULL AND lower(CAST(value AS VARCHAR)) NOT IN ('nan', '-nan')) THEN value END) AS min_value, max(CASE WHEN (value IS NOT NULL AND lower(CAST(value AS VARCHAR)) NOT IN ('nan', '-nan')) THEN value END) AS max_value
FROM vc GROUP BY uri, variable, day
