WITH win AS (
    SELECT box_id, xmin, ymin, xmax, ymax, x0, x1, y0, y1,
           x1 - x0 + 1 AS n_cols, y1 - y0 + 1 AS n_rows,
           COALESCE(x0 >= 0 AND x1 <= 1439 AND y0 >= 0 AND y0 <= y1 AND y1 <= 719, FALSE) AS valid
    FROM (SELECT *,
                 CASE WHEN nn THEN CAST(floor(4 * (least(a, b) + 359.875)) AS INTEGER) END AS x0,
                 CASE WHEN nn THEN CAST(ceil(4 * (greatest(a, b) + 359.875)) AS INTEGER) END AS x1,
                 CASE WHEN nn THEN CAST(floor(4 * (ymin + 89.875)) AS INTEGER) END AS y0,
                 CASE WHEN nn THEN CAST(ceil(4 * (ymax + 89.875)) AS INTEGER) END AS y1
          FROM (SELECT *,
                       CASE WHEN xmin >= 0 THEN xmin - 360 ELSE xmin END AS a,
                       CASE WHEN xmax >= 0 THEN xmax - 360 ELSE xmax END AS b,
                       xmin IS NOT NULL AND ymin IS NOT NULL AND xmax IS NOT NULL
                           AND ymax IS NOT NULL AS nn
                FROM area_boxes))), cur AS (
    SELECT uri, variable, day, y, x, raw, fill_value, loaded_at
    FROM (SELECT *, row_number() OVER (
              PARTITION BY uri, variable, day, y, x
              ORDER BY loaded_at DESC, raw DESC, fill_value DESC) AS rn
          FROM cell_values WHERE TRUE)
    WHERE rn = 1), cb AS (
    SELECT w.box_id, c.uri, c.variable, c.day, c.y, c.x, c.raw, c.fill_value, w.x0, w.y0, w.n_cols, w.n_rows,
           CASE WHEN c.fill_value IS NOT NULL AND c.raw::FLOAT = c.fill_value::FLOAT THEN NULL ELSE c.raw END AS value
    FROM win w JOIN cur c ON c.x BETWEEN w.x0 AND w.x1 AND c.y BETWEEN w.y0 AND w.y1
    WHERE w.valid)
SELECT box_id, uri, variable, day, CAST(count(CASE WHEN (value IS NOT NULL AND lower(CAST(value AS VARCHAR)) NOT IN ('nan', '-nan')) THEN value::DOUBLE END) AS INTEGER) AS n_values,
       sum(cos(radians(y / 4.0 - 89.875)) * CASE WHEN (value IS NOT NULL AND lower(CAST(value AS VARCHAR)) NOT IN ('nan', '-nan')) THEN value::DOUBLE END) / sum(CASE WHEN (value IS NOT NULL AND lower(CAST(value AS VARCHAR)) NOT IN ('nan', '-nan')) THEN cos(radians(y / 4.0 - 89.875)) END) AS weighted_mean
FROM cb GROUP BY box_id, uri, variable, day
