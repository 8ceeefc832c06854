WITH snap AS (
    SELECT point_id, lon, lat, lon_norm, x, y,
           COALESCE(x BETWEEN 0 AND 1439 AND y BETWEEN 0 AND 719, FALSE) AS valid
    FROM (SELECT *,
                 CASE WHEN nn THEN CAST(floor(4 * (lon_norm + 359.875) + 0.5) AS INTEGER) END AS x,
                 CASE WHEN nn THEN CAST(floor(4 * (lat + 89.875) + 0.5) AS INTEGER) END AS y
          FROM (SELECT *, CASE WHEN lon >= 0 THEN lon - 360 ELSE lon END AS lon_norm,
                       lon IS NOT NULL AND lat IS NOT NULL AS nn
                FROM sites)))
SELECT point_id,
       CASE WHEN x IS NULL OR y IS NULL THEN 'null_coordinate'
            WHEN x < 0 OR x > 1439 THEN 'column_out_of_grid'
            ELSE 'row_out_of_grid' END AS reason, x, y
FROM snap WHERE NOT valid
