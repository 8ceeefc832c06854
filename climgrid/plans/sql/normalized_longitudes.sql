SELECT source, id, field, lon, CASE WHEN lon >= 0 THEN lon - 360 ELSE lon END AS lon_norm
FROM (SELECT 'box' AS source, box_id AS id, 'xmin' AS field, xmin AS lon FROM area_boxes
      UNION ALL SELECT 'box', box_id, 'xmax', xmax FROM area_boxes
      UNION ALL SELECT 'site', point_id, 'lon', lon FROM sites)
