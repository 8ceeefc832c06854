WITH cur AS (
    SELECT uri, variable, day, y, x, raw, fill_value, loaded_at
    FROM (SELECT *, row_number() OVER (
              PARTITION BY uri, variable, day, y, x
              ORDER BY loaded_at DESC, raw DESC, fill_value DESC) AS rn
          FROM cell_values WHERE x BETWEEN 0 AND 1439 AND y BETWEEN 0 AND 719)
    WHERE rn = 1), vc AS (SELECT uri, variable, day, y, x, raw, fill_value, CASE WHEN fill_value IS NOT NULL AND raw::FLOAT = fill_value::FLOAT THEN NULL ELSE raw END AS value FROM cur WHERE x BETWEEN 0 AND 1439 AND y BETWEEN 0 AND 719),
bb AS (SELECT uri, variable, day, min(x) AS x0, max(x) AS x1, min(y) AS y0, max(y) AS y1,
              max(x) - min(x) + 1 AS n_cols, max(y) - min(y) + 1 AS n_rows FROM vc GROUP BY ALL),
gi AS (SELECT bb.*, i FROM bb, range(bb.n_cols * bb.n_rows) r(i)),
pv AS (SELECT vc.uri, vc.variable, vc.day, CAST((bb.y1 - vc.y) * bb.n_cols + (vc.x - bb.x0) AS BIGINT) AS i, vc.value
       FROM vc JOIN bb USING (uri, variable, day)),
dense AS (SELECT gi.uri, gi.variable, gi.day, gi.x0, gi.x1, gi.y0, gi.y1, gi.n_cols, gi.n_rows,
                 list(pv.value ORDER BY gi.i) AS pixels, CAST(count(*) - count(pv.i) AS INTEGER) AS n_missing
          FROM gi LEFT JOIN pv ON pv.uri = gi.uri AND pv.variable = gi.variable AND pv.day = gi.day AND pv.i = gi.i
          GROUP BY ALL)
SELECT uri, variable, day, x0, x1, y0, y1,
       [pixels[r * n_cols + 1: (r + 1) * n_cols] FOR r IN range(n_rows)] AS matrix FROM dense
