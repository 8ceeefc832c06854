WITH f AS (SELECT uri, min(loaded_at) AS first_load FROM cell_values GROUP BY uri)
SELECT c.uri, c.variable, c.day, c.y, c.x, c.loaded_at,
       (epoch_us(c.loaded_at) - epoch_us(f.first_load)) / 3600000000.0 AS delay_hours
FROM cell_values c JOIN f ON c.uri = f.uri
WHERE epoch_us(c.loaded_at) - epoch_us(f.first_load) > 86400000000
