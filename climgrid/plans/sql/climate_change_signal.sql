WITH ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY model, scenario, run, year, variable, day, y, x
        ORDER BY loaded_at DESC, raw DESC, fill_value DESC) AS place
    FROM run_cells
), means AS (
    SELECT model, scenario, run, variable, y, x, count(*) AS n, avg(CAST(raw AS DOUBLE)) AS mean
    FROM ranked
    WHERE place = 1 AND CAST(raw AS VARCHAR) <> 'nan' AND raw <> fill_value
    GROUP BY ALL
)
SELECT f.model, f.scenario, f.run, f.variable, f.y, f.x, p.n AS n_historical, f.n AS n_scenario,
       p.mean AS historical_mean, f.mean AS scenario_mean, f.mean - p.mean AS change
FROM means f JOIN means p USING (model, run, variable, y, x)
WHERE f.scenario <> 'historical' AND p.scenario = 'historical'
