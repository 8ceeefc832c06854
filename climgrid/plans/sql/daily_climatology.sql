WITH cur AS (
    SELECT uri, variable, day, y, x, raw, fill_value, loaded_at
    FROM (SELECT *, row_number() OVER (
              PARTITION BY uri, variable, day, y, x
              ORDER BY loaded_at DESC, raw DESC, fill_value DESC) AS rn
          FROM cell_values WHERE x BETWEEN 0 AND 1439 AND y BETWEEN 0 AND 719)
    WHERE rn = 1), vc AS (SELECT uri, variable, day, y, x, raw, fill_value, CASE WHEN fill_value IS NOT NULL AND raw::FLOAT = fill_value::FLOAT THEN NULL ELSE raw END AS value FROM cur WHERE x BETWEEN 0 AND 1439 AND y BETWEEN 0 AND 719)
SELECT variable, day, y, x, CAST(count(DISTINCT uri) AS INTEGER) AS n_files, avg(value::DOUBLE) AS mean_value,
       min(value) AS min_value, max(value) AS max_value
FROM vc WHERE (value IS NOT NULL AND lower(CAST(value AS VARCHAR)) NOT IN ('nan', '-nan')) GROUP BY variable, day, y, x
