SELECT uri, variable, day, y, x, CAST(count(*) AS INTEGER) AS n_rows,
       CAST(count(DISTINCT raw) AS INTEGER) AS n_values,
       arg_min(raw, (loaded_at, raw)) AS first_raw, min(loaded_at) AS first_loaded_at,
       arg_max(raw, (loaded_at, raw)) AS last_raw, max(loaded_at) AS last_loaded_at
FROM cell_values GROUP BY uri, variable, day, y, x HAVING count(DISTINCT raw) >= 2
