WITH ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY model, scenario, run, year, variable, day, y, x
        ORDER BY loaded_at DESC, raw DESC, fill_value DESC) AS place
    FROM run_cells
), good AS (
    SELECT * FROM ranked
    WHERE place = 1 AND CAST(raw AS VARCHAR) <> 'nan' AND raw <> fill_value
), days AS (
    SELECT lo.*, (CAST(lo.raw AS DOUBLE) + CAST(hi.raw AS DOUBLE)) / 2 - 273.15 AS mean
    FROM good lo JOIN good hi USING (model, scenario, run, year, day, y, x)
    WHERE lo.variable = 'tasmin' AND hi.variable = 'tasmax'
)
SELECT model, scenario, run, year, y, x, CAST(count(*) AS INTEGER) AS n_days,
       sum(greatest(mean - 10, 0)) AS degree_days
FROM days
GROUP BY ALL
