WITH cur AS (
    SELECT uri, variable, day, y, x, raw, fill_value, loaded_at
    FROM (SELECT *, row_number() OVER (
              PARTITION BY uri, variable, day, y, x
              ORDER BY loaded_at DESC, raw DESC, fill_value DESC) AS rn
          FROM cell_values WHERE TRUE)
    WHERE rn = 1)
SELECT uri, variable, day, y, x, raw, fill_value, loaded_at FROM cur
