WITH v AS (
    SELECT uri, variable, day, y, x, loaded_at, raw, max(fill_value) AS fill_value
    FROM cell_values GROUP BY uri, variable, day, y, x, loaded_at, raw),
r AS (SELECT *, row_number() OVER (PARTITION BY uri, variable, day, y, x
                                   ORDER BY loaded_at DESC, raw DESC, fill_value DESC) AS rn,
             count(*) OVER (PARTITION BY uri, variable, day, y, x) AS n
      FROM v)
SELECT uri, variable, day, y, x, raw, fill_value, loaded_at, CAST(n AS INTEGER) AS n_versions
FROM r WHERE rn = 1
