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
                FROM sites))), rd AS (
    SELECT request_id, kind, uri, box_id, point_id, days,
           CAST(i - 1 AS INTEGER) AS seq, days[i] AS requested,
           TRY_CAST(trunc(days[i]) AS INTEGER) AS day
    FROM (SELECT *, generate_subscripts(days, 1) AS i FROM extract_requests)), cur AS (
    SELECT uri, variable, day, y, x, raw, fill_value, loaded_at
    FROM (SELECT *, row_number() OVER (
              PARTITION BY uri, variable, day, y, x
              ORDER BY loaded_at DESC, raw DESC, fill_value DESC) AS rn
          FROM cell_values WHERE TRUE)
    WHERE rn = 1),
t AS (
    SELECT rd.request_id, rd.uri, rd.seq, rd.day, w.x0, w.x1, w.y0, w.y1
    FROM rd JOIN win w ON rd.box_id = w.box_id
    WHERE rd.kind IN ('box', 'slice', 'display') AND w.valid
      AND (rd.kind = 'box' OR rd.seq = 0)
    UNION ALL
    SELECT rd.request_id, rd.uri, rd.seq, rd.day, s.x, s.x, s.y, s.y
    FROM rd JOIN snap s ON rd.point_id = s.point_id WHERE rd.kind = 'point' AND s.valid)
SELECT t.request_id, t.seq, t.uri, c.variable, t.day, c.y, c.x, c.raw, c.fill_value
FROM t JOIN cur c ON c.uri = t.uri AND c.day = t.day
    AND c.x BETWEEN t.x0 AND t.x1 AND c.y BETWEEN t.y0 AND t.y1
