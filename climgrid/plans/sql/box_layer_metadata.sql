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
    FROM (SELECT *, generate_subscripts(days, 1) AS i FROM extract_requests)), hfill AS (
    SELECT uri, variable, ordinal, dtype, shape[1] AS n_days,
           TRY_CAST(trim(split_part(fill_text, ',', 1)) AS DOUBLE)::FLOAT AS fill_value
    FROM (SELECT uri, name AS variable, ordinal, dtype, shape,
                 list_filter(attrs, lambda a: a.name = '_FillValue')[1].value AS fill_text,
                 row_number() OVER (PARTITION BY uri ORDER BY ordinal) AS rn
          FROM nc_variables WHERE name IN ('tasmin', 'tasmax', 'pr'))
    WHERE rn = 1),
b AS (SELECT r.request_id, r.box_id, r.uri, h.fill_value, w.*
      FROM extract_requests r JOIN win w ON r.box_id = w.box_id JOIN hfill h ON h.uri = r.uri
      WHERE r.kind = 'box' AND w.valid AND len(r.days) > 0),
k AS (SELECT request_id, seq, COALESCE((date_diff('day', DATE '1970-01-01', make_date(TRY_CAST(NULLIF(regexp_extract(uri, '_(2[01][0-9]{2}).', 1), '') AS INTEGER), 1, 1)) + day)::BIGINT * 86400000, day::BIGINT) AS instant FROM rd WHERE kind = 'box'),
kb AS (SELECT request_id, arg_min(instant, seq) AS first_instant, arg_max(instant, seq) AS last_instant,
              min(instant) AS min_instant, max(instant) AS max_instant FROM k GROUP BY request_id)
SELECT b.request_id, b.box_id, b.uri, 'float32' AS cell_type, b.fill_value, 'EPSG:4326' AS crs,
       1 AS layout_cols, 1 AS layout_rows, b.n_cols AS tile_cols, b.n_rows AS tile_rows,
       b.xmin, b.ymin, b.xmax, b.ymax,
       b.x0 / 4.0 - 360 AS snapped_xmin, b.y0 / 4.0 - 90 AS snapped_ymin,
       (b.x1 + 1) / 4.0 - 360 AS snapped_xmax, (b.y1 + 1) / 4.0 - 90 AS snapped_ymax,
       kb.first_instant, kb.last_instant, kb.min_instant, kb.max_instant
FROM b JOIN kb ON b.request_id = kb.request_id
