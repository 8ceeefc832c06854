SELECT uri, variable, count(*) AS n_rows, CAST(count(DISTINCT day) AS INTEGER) AS n_days,
       min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM cell_values WHERE uri NOT IN (SELECT uri FROM nc_files)
GROUP BY uri, variable
