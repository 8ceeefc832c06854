WITH base AS (
    SELECT box_id, xmin, xmax, ymin, ymax,
           CASE WHEN xmin >= 0 THEN xmin - 360 ELSE xmin END AS a,
           CASE WHEN xmax >= 0 THEN xmax - 360 ELSE xmax END AS b0
    FROM area_boxes
    WHERE xmin IS NOT NULL AND ymin IS NOT NULL AND xmax IS NOT NULL AND ymax IS NOT NULL),
w AS (
    SELECT *, CAST(floor(4 * (a + 359.875)) AS INTEGER) AS x0,
           CAST(ceil(4 * (CASE WHEN b0 < a OR (b0 = a AND xmin <> xmax) THEN b0 + 360 ELSE b0 END
                          + 359.875)) AS INTEGER) AS x1,
           CAST(floor(4 * (ymin + 89.875)) AS INTEGER) AS y0,
           CAST(ceil(4 * (ymax + 89.875)) AS INTEGER) AS y1
    FROM base)
SELECT box_id, ((x0 % 1440) + 1440) % 1440 AS first_col,
       ((x0 + least(x1 - x0 + 1, 1440) - 1) % 1440 + 1440) % 1440 AS last_col,
       least(x1 - x0 + 1, 1440) AS n_cols, y0, y1, y1 - y0 + 1 AS n_rows,
       (y0 >= 0 AND y0 <= y1 AND y1 <= 719) AS valid
FROM w
