WITH snap AS (
    SELECT point_id, lon, lat, lon_norm, x, y,
           COALESCE(x BETWEEN 0 AND 1439 AND y BETWEEN 0 AND 719, FALSE) AS valid
    FROM (SELECT *,
                 CASE WHEN nn THEN CAST(floor(4 * (lon_norm + 359.875) + 0.5) AS INTEGER) END AS x,
                 CASE WHEN nn THEN CAST(floor(4 * (lat + 89.875) + 0.5) AS INTEGER) END AS y
          FROM (SELECT *, CASE WHEN lon >= 0 THEN lon - 360 ELSE lon END AS lon_norm,
                       lon IS NOT NULL AND lat IS NOT NULL AS nn
                FROM sites))),
k AS (SELECT DISTINCT uri, variable, day, x, y FROM cell_values),
pc AS (SELECT x, y, CAST(count(DISTINCT uri) AS INTEGER) AS n_files,
              list(DISTINCT variable ORDER BY variable) AS variables,
              CAST(count(DISTINCT (uri, day)) AS INTEGER) AS n_file_days
       FROM k GROUP BY x, y)
SELECT s.point_id, s.x, s.y, coalesce(pc.n_files, 0) AS n_files,
       coalesce(pc.variables, []::VARCHAR[]) AS variables, coalesce(pc.n_file_days, 0) AS n_file_days
FROM snap s LEFT JOIN pc ON s.x = pc.x AND s.y = pc.y WHERE s.valid
