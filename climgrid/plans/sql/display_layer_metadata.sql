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
                FROM area_boxes))), hfill AS (
    SELECT uri, variable, ordinal, dtype, shape[1] AS n_days,
           TRY_CAST(trim(split_part(fill_text, ',', 1)) AS DOUBLE)::FLOAT AS fill_value
    FROM (SELECT uri, name AS variable, ordinal, dtype, shape,
                 list_filter(attrs, lambda a: a.name = '_FillValue')[1].value AS fill_text,
                 row_number() OVER (PARTITION BY uri ORDER BY ordinal) AS rn
          FROM nc_variables WHERE name IN ('tasmin', 'tasmax', 'pr'))
    WHERE rn = 1)
SELECT r.request_id, r.box_id, r.uri, 'float32' AS cell_type, h.fill_value, 'EPSG:4326' AS crs,
       1 AS layout_cols, 1 AS layout_rows,
       CAST(2 ** ceil(log2(w.n_cols)) AS INTEGER) AS tile_cols,
       CAST(2 ** ceil(log2(w.n_rows)) AS INTEGER) AS tile_rows,
       w.xmin, w.ymin, w.xmax, w.ymax, 0 AS min_key_col, 0 AS min_key_row, 0 AS max_key_col, 0 AS max_key_row
FROM extract_requests r JOIN win w ON r.box_id = w.box_id JOIN hfill h ON h.uri = r.uri
WHERE r.kind = 'display' AND w.valid AND len(r.days) > 0
