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
                FROM area_boxes))), rd AS (
    SELECT request_id, kind, uri, box_id, point_id, days,
           CAST(i - 1 AS INTEGER) AS seq, days[i] AS requested,
           TRY_CAST(trunc(days[i]) AS INTEGER) AS day
    FROM (SELECT *, generate_subscripts(days, 1) AS i FROM extract_requests)), cur AS (
    SELECT uri, variable, day, y, x, raw, fill_value, loaded_at
    FROM (SELECT *, row_number() OVER (
              PARTITION BY uri, variable, day, y, x
              ORDER BY loaded_at DESC, raw DESC, fill_value DESC) AS rn
          FROM cell_values WHERE TRUE)
    WHERE rn = 1), br AS (
    SELECT rd.request_id, rd.box_id, rd.uri, rd.seq, rd.day, w.x0, w.x1, w.y0, w.y1, w.n_cols, w.n_rows
    FROM rd JOIN win w ON rd.box_id = w.box_id
    WHERE rd.kind = 'slice' AND w.valid AND rd.seq = 0), pk AS (
    SELECT br.*, c.variable, c.y, c.x, c.raw, c.fill_value, CASE WHEN c.fill_value IS NOT NULL AND c.raw::FLOAT = c.fill_value::FLOAT THEN NULL ELSE c.raw END AS value
    FROM br JOIN cur c ON c.uri = br.uri AND c.day = br.day
        AND c.x BETWEEN br.x0 AND br.x1 AND c.y BETWEEN br.y0 AND br.y1),
g AS (SELECT DISTINCT request_id, box_id, uri, variable, day, x0, x1, y0, y1, n_cols, n_rows FROM pk),
gi AS (SELECT g.request_id, g.box_id, g.uri, g.variable, g.day, g.x0, g.x1, g.y0, g.y1, g.n_cols, g.n_rows, i FROM g, range(g.n_cols * g.n_rows) r(i)),
pv AS (SELECT request_id, box_id, uri, variable, day, x0, x1, y0, y1, CAST((y1 - y) * n_cols + (x - x0) AS BIGINT) AS i, raw AS v FROM pk p),
dense AS (
    SELECT gi.request_id, gi.box_id, gi.uri, gi.variable, gi.day, gi.x0, gi.x1, gi.y0, gi.y1, gi.n_cols, gi.n_rows,
           list(pv.v ORDER BY gi.i) AS pixels, CAST(count(*) - count(pv.i) AS INTEGER) AS n_missing
    FROM gi LEFT JOIN pv ON pv.request_id IS NOT DISTINCT FROM gi.request_id AND pv.box_id IS NOT DISTINCT FROM gi.box_id AND pv.uri IS NOT DISTINCT FROM gi.uri AND pv.variable IS NOT DISTINCT FROM gi.variable AND pv.day IS NOT DISTINCT FROM gi.day AND pv.x0 IS NOT DISTINCT FROM gi.x0 AND pv.x1 IS NOT DISTINCT FROM gi.x1 AND pv.y0 IS NOT DISTINCT FROM gi.y0 AND pv.y1 IS NOT DISTINCT FROM gi.y1 AND pv.i = gi.i
    GROUP BY gi.request_id, gi.box_id, gi.uri, gi.variable, gi.day, gi.x0, gi.x1, gi.y0, gi.y1, gi.n_cols, gi.n_rows)
SELECT request_id, box_id, uri, variable, day, n_cols, n_rows,
       [pixels[r * n_cols + 1: (r + 1) * n_cols] FOR r IN range(n_rows)] AS matrix
FROM dense
