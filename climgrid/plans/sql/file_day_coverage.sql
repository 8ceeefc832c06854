WITH d AS (
    SELECT uri, variable, day, count(*) AS n FROM (
        SELECT DISTINCT uri, variable, day, y, x FROM cell_values WHERE x BETWEEN 0 AND 1439 AND y BETWEEN 0 AND 719)
    GROUP BY uri, variable, day)
SELECT uri, variable, min(day) AS first_day, max(day) AS last_day,
       CAST(count(*) AS INTEGER) AS n_days, CAST(max(day) - min(day) + 1 - count(*) AS INTEGER) AS missing_days,
       sum(n)::BIGINT AS n_cells, min(n) AS min_cells_per_day, max(n) AS max_cells_per_day
FROM d GROUP BY uri, variable
