WITH cur AS (
    SELECT uri, variable, day, y, x, raw, fill_value, loaded_at
    FROM (SELECT *, row_number() OVER (
              PARTITION BY uri, variable, day, y, x
              ORDER BY loaded_at DESC, raw DESC, fill_value DESC) AS rn
          FROM cell_values WHERE variable = 'tasmax' AND x BETWEEN 0 AND 1439 AND y BETWEEN 0 AND 719)
    WHERE rn = 1), vc AS (SELECT uri, variable, day, y, x, raw, fill_value, CASE WHEN fill_value IS NOT NULL AND raw::FLOAT = fill_value::FLOAT THEN NULL ELSE raw END AS value FROM cur WHERE x BETWEEN 0 AND 1439 AND y BETWEEN 0 AND 719),
hot AS (SELECT uri, y, x, day, day - row_number() OVER (PARTITION BY uri, y, x ORDER BY day) AS grp
        FROM vc WHERE CASE WHEN (value IS NOT NULL AND lower(CAST(value AS VARCHAR)) NOT IN ('nan', '-nan')) THEN value::DOUBLE END > 303.15),
runs AS (SELECT uri, y, x, count(*) AS n, min(day) AS start FROM hot GROUP BY uri, y, x, grp),
best AS (SELECT uri, y, x, max(n) AS max_run, arg_min(start, (-n, start)) AS start_day, sum(n) AS n_hot
         FROM runs GROUP BY uri, y, x)
SELECT a.uri, a.y, a.x, CAST(coalesce(b.max_run, 0) AS INTEGER) AS max_run, b.start_day,
       CAST(coalesce(b.n_hot, 0) AS INTEGER) AS n_hot
FROM (SELECT DISTINCT uri, y, x FROM vc) a LEFT JOIN best b USING (uri, y, x)
