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
                FROM area_boxes))), snap AS (
    SELECT point_id, lon, lat, lon_norm, x, y,
           COALESCE(x BETWEEN 0 AND 1439 AND y BETWEEN 0 AND 719, FALSE) AS valid
    FROM (SELECT *,
                 CASE WHEN nn THEN CAST(floor(4 * (lon_norm + 359.875) + 0.5) AS INTEGER) END AS x,
                 CASE WHEN nn THEN CAST(floor(4 * (lat + 89.875) + 0.5) AS INTEGER) END AS y
          FROM (SELECT *, CASE WHEN lon >= 0 THEN lon - 360 ELSE lon END AS lon_norm,
                       lon IS NOT NULL AND lat IS NOT NULL AS nn
                FROM sites))), hfill AS (
    SELECT uri, variable, ordinal, dtype, shape[1] AS n_days,
           TRY_CAST(trim(split_part(fill_text, ',', 1)) AS DOUBLE)::FLOAT AS fill_value
    FROM (SELECT uri, name AS variable, ordinal, dtype, shape,
                 list_filter(attrs, lambda a: a.name = '_FillValue')[1].value AS fill_text,
                 row_number() OVER (PARTITION BY uri ORDER BY ordinal) AS rn
          FROM nc_variables WHERE name IN ('tasmin', 'tasmax', 'pr'))
    WHERE rn = 1),
j AS (
    SELECT r.*, f.uri IS NOT NULL AS listed, h.uri IS NOT NULL AS known, h.n_days AS n_len,
           CASE WHEN r.kind IN ('box', 'slice', 'display') THEN w.box_id IS NOT NULL
                WHEN r.kind = 'point' THEN s.point_id IS NOT NULL ELSE FALSE END AS found,
           CASE WHEN r.kind IN ('box', 'slice', 'display') THEN w.x0 IS NULL ELSE s.x IS NULL END AS null_coord,
           CASE WHEN r.kind IN ('box', 'slice', 'display') THEN w.valid ELSE s.valid END AS ok_target
    FROM extract_requests r
    LEFT JOIN (SELECT DISTINCT uri FROM nc_files) f ON r.uri = f.uri
    LEFT JOIN hfill h ON r.uri = h.uri
    LEFT JOIN win w ON r.box_id = w.box_id
    LEFT JOIN snap s ON r.point_id = s.point_id),
k AS (
    SELECT *, CASE
        WHEN NOT listed THEN 'unknown_file'
        WHEN NOT known THEN 'no_variable'
        WHEN NOT found THEN 'missing_target'
        WHEN null_coord THEN 'null_coordinate'
        WHEN NOT ok_target THEN 'out_of_grid'
        WHEN days IS NULL OR len(days) = 0
             OR len(list_filter(days, lambda d: TRY_CAST(trunc(d) AS INTEGER) IS NULL
                               OR TRY_CAST(trunc(d) AS INTEGER) < 0
                               OR TRY_CAST(trunc(d) AS INTEGER) >= n_len)) > 0 THEN 'bad_days'
        END AS reason
    FROM j)
SELECT request_id, kind, CASE WHEN reason IS NULL THEN 'ok' ELSE 'rejected' END AS status, reason
FROM k
