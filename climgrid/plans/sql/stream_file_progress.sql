SELECT uri, variable, count(*) AS n_rows, count(DISTINCT (day, y, x)) AS n_cells,
       CAST(count(DISTINCT day) AS INTEGER) AS n_days, max(loaded_at) AS last_loaded_at
FROM cell_values GROUP BY uri, variable
