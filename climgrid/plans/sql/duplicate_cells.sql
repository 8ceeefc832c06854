SELECT uri, variable, day, y, x, raw, fill_value, loaded_at, CAST(count(*) AS INTEGER) AS n_copies
FROM cell_values GROUP BY ALL HAVING count(*) >= 2
