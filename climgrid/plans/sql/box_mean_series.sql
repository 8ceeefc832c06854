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
    WHERE rd.kind = 'box' AND w.valid), pk AS (
    SELECT br.*, c.variable, c.y, c.x, c.raw, c.fill_value, CASE WHEN c.fill_value IS NOT NULL AND c.raw::FLOAT = c.fill_value::FLOAT THEN NULL ELSE c.raw END AS value
    FROM br JOIN cur c ON c.uri = br.uri AND c.day = br.day
        AND c.x BETWEEN br.x0 AND br.x1 AND c.y BETWEEN br.y0 AND br.y1)
SELECT request_id, variable, seq, day,
       COALESCE((date_diff('day', DATE '1970-01-01', make_date(TRY_CAST(NULLIF(regexp_extract(uri, '_(2[01][0-9]{2}).', 1), '') AS INTEGER), 1, 1)) + day)::BIGINT * 86400000, day::BIGINT) AS instant, CASE WHEN TRY_CAST(NULLIF(regexp_extract(uri, '_(2[01][0-9]{2}).', 1), '') AS INTEGER) IS NOT NULL THEN epoch_ms((date_diff('day', DATE '1970-01-01', make_date(TRY_CAST(NULLIF(regexp_extract(uri, '_(2[01][0-9]{2}).', 1), '') AS INTEGER), 1, 1)) + day)::BIGINT * 86400000) END AS ts,
       CAST(count(CASE WHEN NOT lower(CAST(value AS VARCHAR)) IN ('nan', '-nan') THEN value END) AS INTEGER) AS n_values,
       avg(CASE WHEN NOT lower(CAST(value AS VARCHAR)) IN ('nan', '-nan') THEN value::DOUBLE END) AS mean_value
FROM pk GROUP BY request_id, uri, variable, seq, day
