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
                FROM sites))),
t AS (
    SELECT r.request_id, r.kind, r.uri, r.days, w.n_cols, w.n_rows
    FROM extract_requests r JOIN win w ON r.box_id = w.box_id
    WHERE r.kind IN ('box', 'slice', 'display') AND w.valid
    UNION ALL
    SELECT r.request_id, r.kind, r.uri, r.days, 1, 1
    FROM extract_requests r JOIN snap s ON r.point_id = s.point_id
    WHERE r.kind = 'point' AND s.valid)
SELECT request_id, kind, uri,
       CAST(CASE WHEN kind IN ('slice', 'display') THEN least(coalesce(len(days), 0), 1)
                 ELSE coalesce(len(days), 0) END AS INTEGER) AS n_days,
       n_cols, n_rows,
       CAST(CASE WHEN kind IN ('slice', 'display') THEN least(coalesce(len(days), 0), 1)
                 ELSE coalesce(len(days), 0) END AS BIGINT) * n_cols * n_rows AS planned_cells
FROM t
