WITH snap AS (
    SELECT point_id, lon, lat, lon_norm, x, y,
           COALESCE(x BETWEEN 0 AND 1439 AND y BETWEEN 0 AND 719, FALSE) AS valid
    FROM (SELECT *,
                 CASE WHEN nn THEN CAST(floor(4 * (lon_norm + 359.875) + 0.5) AS INTEGER) END AS x,
                 CASE WHEN nn THEN CAST(floor(4 * (lat + 89.875) + 0.5) AS INTEGER) END AS y
          FROM (SELECT *, CASE WHEN lon >= 0 THEN lon - 360 ELSE lon END AS lon_norm,
                       lon IS NOT NULL AND lat IS NOT NULL AS nn
                FROM sites))), cur AS (
    SELECT uri, variable, day, y, x, raw, fill_value, loaded_at
    FROM (SELECT *, row_number() OVER (
              PARTITION BY uri, variable, day, y, x
              ORDER BY loaded_at DESC, raw DESC, fill_value DESC) AS rn
          FROM cell_values WHERE TRUE)
    WHERE rn = 1), sc AS (
    SELECT s.point_id, c.uri, c.variable, c.day, c.x, c.y, c.raw,
           CASE WHEN c.fill_value IS NOT NULL AND c.raw::FLOAT = c.fill_value::FLOAT THEN NULL ELSE c.raw END AS value
    FROM snap s JOIN cur c ON c.x = s.x AND c.y = s.y WHERE s.valid)
SELECT point_id, uri, variable, CAST(count(*) AS INTEGER) AS n_values,
       min(value) AS min_value, arg_min(day, (value, day)) AS min_day,
       max(value) AS max_value, arg_min(day, (-value, day)) AS max_day
FROM sc WHERE (value IS NOT NULL AND lower(CAST(value AS VARCHAR)) NOT IN ('nan', '-nan')) GROUP BY point_id, uri, variable
