WITH rd AS (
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
base AS (
    SELECT box_id, xmin, xmax, ymin, ymax,
           CASE WHEN xmin >= 0 THEN xmin - 360 ELSE xmin END AS a,
           CASE WHEN xmax >= 0 THEN xmax - 360 ELSE xmax END AS b0
    FROM area_boxes
    WHERE xmin IS NOT NULL AND ymin IS NOT NULL AND xmax IS NOT NULL AND ymax IS NOT NULL),
w0 AS (
    SELECT box_id, CAST(floor(4 * (a + 359.875)) AS INTEGER) AS x0,
           CAST(ceil(4 * (CASE WHEN b0 < a OR (b0 = a AND xmin <> xmax) THEN b0 + 360 ELSE b0 END
                          + 359.875)) AS INTEGER) AS x1,
           CAST(floor(4 * (ymin + 89.875)) AS INTEGER) AS y0,
           CAST(ceil(4 * (ymax + 89.875)) AS INTEGER) AS y1
    FROM base),
w AS (SELECT box_id, ((x0 % 1440) + 1440) % 1440 AS first_col, least(x1 - x0 + 1, 1440) AS n_cols,
             y0, y1, y1 - y0 + 1 AS n_rows FROM w0 WHERE y0 >= 0 AND y0 <= y1 AND y1 <= 719),
br AS (SELECT rd.request_id, rd.uri, rd.seq, rd.day, w.* FROM rd JOIN w ON rd.box_id = w.box_id
       WHERE rd.kind = 'box'),
pk AS (
    SELECT br.request_id, br.seq, br.day, br.first_col, br.n_cols, br.y0, br.y1, br.n_rows,
           c.variable, c.y, c.x, CASE WHEN c.fill_value IS NOT NULL AND c.raw::FLOAT = c.fill_value::FLOAT THEN NULL ELSE c.raw END AS value
    FROM br JOIN cur c ON c.uri = br.uri AND c.day = br.day AND c.y BETWEEN br.y0 AND br.y1
        AND (((c.x - br.first_col) % 1440) + 1440) % 1440 < br.n_cols),
g AS (SELECT DISTINCT request_id, variable, seq, day, first_col, y0, y1, n_cols, n_rows FROM pk),
gi AS (SELECT g.request_id, g.variable, g.seq, g.day, g.first_col, g.y0, g.y1, g.n_cols, g.n_rows, i FROM g, range(g.n_cols * g.n_rows) r(i)),
pv AS (SELECT request_id, variable, seq, day, first_col, y0, y1, CAST((y1 - y) * n_cols + ((((x - first_col) % 1440) + 1440) % 1440) AS BIGINT) AS i, value AS v FROM pk p),
dense AS (
    SELECT gi.request_id, gi.variable, gi.seq, gi.day, gi.first_col, gi.y0, gi.y1, gi.n_cols, gi.n_rows,
           list(pv.v ORDER BY gi.i) AS pixels, CAST(count(*) - count(pv.i) AS INTEGER) AS n_missing
    FROM gi LEFT JOIN pv ON pv.request_id IS NOT DISTINCT FROM gi.request_id AND pv.variable IS NOT DISTINCT FROM gi.variable AND pv.seq IS NOT DISTINCT FROM gi.seq AND pv.day IS NOT DISTINCT FROM gi.day AND pv.first_col IS NOT DISTINCT FROM gi.first_col AND pv.y0 IS NOT DISTINCT FROM gi.y0 AND pv.y1 IS NOT DISTINCT FROM gi.y1 AND pv.i = gi.i
    GROUP BY gi.request_id, gi.variable, gi.seq, gi.day, gi.first_col, gi.y0, gi.y1, gi.n_cols, gi.n_rows)
SELECT request_id, variable, seq, day, first_col, n_cols, y0, y1, n_rows, pixels FROM dense
