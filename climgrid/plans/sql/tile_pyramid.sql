WITH cur AS (
    SELECT uri, variable, day, y, x, raw, fill_value, loaded_at
    FROM (SELECT *, row_number() OVER (
              PARTITION BY uri, variable, day, y, x
              ORDER BY loaded_at DESC, raw DESC, fill_value DESC) AS rn
          FROM cell_values WHERE x BETWEEN 0 AND 1439 AND y BETWEEN 0 AND 719)
    WHERE rn = 1), vc AS (SELECT uri, variable, day, y, x, raw, fill_value, CASE WHEN fill_value IS NOT NULL AND raw::FLOAT = fill_value::FLOAT THEN NULL ELSE raw END AS value FROM cur WHERE x BETWEEN 0 AND 1439 AND y BETWEEN 0 AND 719),
l0 AS (SELECT uri, variable, day, y, x, value::DOUBLE AS value, 1::BIGINT AS n_base FROM vc WHERE (value IS NOT NULL AND lower(CAST(value AS VARCHAR)) NOT IN ('nan', '-nan'))),
l1 AS (SELECT uri, variable, day, y // 2 AS y, x // 2 AS x, avg(value) AS value, sum(n_base)::BIGINT AS n_base FROM l0 GROUP BY ALL),
l2 AS (SELECT uri, variable, day, y // 2 AS y, x // 2 AS x, avg(value) AS value, sum(n_base)::BIGINT AS n_base FROM l1 GROUP BY ALL),
l3 AS (SELECT uri, variable, day, y // 2 AS y, x // 2 AS x, avg(value) AS value, sum(n_base)::BIGINT AS n_base FROM l2 GROUP BY ALL),
l4 AS (SELECT uri, variable, day, y // 2 AS y, x // 2 AS x, avg(value) AS value, sum(n_base)::BIGINT AS n_base FROM l3 GROUP BY ALL),
l5 AS (SELECT uri, variable, day, y // 2 AS y, x // 2 AS x, avg(value) AS value, sum(n_base)::BIGINT AS n_base FROM l4 GROUP BY ALL),
l6 AS (SELECT uri, variable, day, y // 2 AS y, x // 2 AS x, avg(value) AS value, sum(n_base)::BIGINT AS n_base FROM l5 GROUP BY ALL),
l7 AS (SELECT uri, variable, day, y // 2 AS y, x // 2 AS x, avg(value) AS value, sum(n_base)::BIGINT AS n_base FROM l6 GROUP BY ALL),
l8 AS (SELECT uri, variable, day, y // 2 AS y, x // 2 AS x, avg(value) AS value, sum(n_base)::BIGINT AS n_base FROM l7 GROUP BY ALL),
l9 AS (SELECT uri, variable, day, y // 2 AS y, x // 2 AS x, avg(value) AS value, sum(n_base)::BIGINT AS n_base FROM l8 GROUP BY ALL),
l10 AS (SELECT uri, variable, day, y // 2 AS y, x // 2 AS x, avg(value) AS value, sum(n_base)::BIGINT AS n_base FROM l9 GROUP BY ALL),
l11 AS (SELECT uri, variable, day, y // 2 AS y, x // 2 AS x, avg(value) AS value, sum(n_base)::BIGINT AS n_base FROM l10 GROUP BY ALL)
SELECT uri, variable, day, 1 AS level, y, x, value, n_base FROM l1
UNION ALL
SELECT uri, variable, day, 2 AS level, y, x, value, n_base FROM l2
UNION ALL
SELECT uri, variable, day, 3 AS level, y, x, value, n_base FROM l3
UNION ALL
SELECT uri, variable, day, 4 AS level, y, x, value, n_base FROM l4
UNION ALL
SELECT uri, variable, day, 5 AS level, y, x, value, n_base FROM l5
UNION ALL
SELECT uri, variable, day, 6 AS level, y, x, value, n_base FROM l6
UNION ALL
SELECT uri, variable, day, 7 AS level, y, x, value, n_base FROM l7
UNION ALL
SELECT uri, variable, day, 8 AS level, y, x, value, n_base FROM l8
UNION ALL
SELECT uri, variable, day, 9 AS level, y, x, value, n_base FROM l9
UNION ALL
SELECT uri, variable, day, 10 AS level, y, x, value, n_base FROM l10
UNION ALL
SELECT uri, variable, day, 11 AS level, y, x, value, n_base FROM l11
