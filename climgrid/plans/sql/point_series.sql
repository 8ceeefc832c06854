WITH snap AS (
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
pr AS (SELECT rd.request_id, rd.point_id, rd.uri, rd.seq, rd.day, s.x, s.y
       FROM rd JOIN snap s ON rd.point_id = s.point_id WHERE rd.kind = 'point' AND s.valid)
SELECT pr.request_id, pr.point_id, pr.uri, c.variable, pr.seq, pr.day, pr.x, pr.y,
       COALESCE((date_diff('day', DATE '1970-01-01', make_date(TRY_CAST(NULLIF(regexp_extract(pr.uri, '_(2[01][0-9]{2}).', 1), '') AS INTEGER), 1, 1)) + pr.day)::BIGINT * 86400000, pr.day::BIGINT) AS instant, CASE WHEN TRY_CAST(NULLIF(regexp_extract(pr.uri, '_(2[01][0-9]{2}).', 1), '') AS INTEGER) IS NOT NULL THEN epoch_ms((date_diff('day', DATE '1970-01-01', make_date(TRY_CAST(NULLIF(regexp_extract(pr.uri, '_(2[01][0-9]{2}).', 1), '') AS INTEGER), 1, 1)) + pr.day)::BIGINT * 86400000) END AS ts,
       c.raw, CASE WHEN c.fill_value IS NOT NULL AND c.raw::FLOAT = c.fill_value::FLOAT THEN NULL ELSE c.raw END AS value
FROM pr JOIN cur c ON c.uri = pr.uri AND c.day = pr.day AND c.x = pr.x AND c.y = pr.y
