WITH cur AS (
    SELECT uri, variable, day, y, x, raw, fill_value, loaded_at
    FROM (SELECT *, row_number() OVER (
              PARTITION BY uri, variable, day, y, x
              ORDER BY loaded_at DESC, raw DESC, fill_value DESC) AS rn
          FROM cell_values WHERE x BETWEEN 0 AND 1439 AND y BETWEEN 0 AND 719)
    WHERE rn = 1), vc AS (SELECT uri, variable, day, y, x, raw, fill_value, CASE WHEN fill_value IS NOT NULL AND raw::FLOAT = fill_value::FLOAT THEN NULL ELSE raw END AS value FROM cur WHERE x BETWEEN 0 AND 1439 AND y BETWEEN 0 AND 719),
am AS (SELECT variable, TRY_CAST(NULLIF(regexp_extract(uri, '_(2[01][0-9]{2}).', 1), '') AS INTEGER) AS year, y, x, avg(value::DOUBLE) AS m
       FROM vc WHERE TRY_CAST(NULLIF(regexp_extract(uri, '_(2[01][0-9]{2}).', 1), '') AS INTEGER) IS NOT NULL AND (value IS NOT NULL AND lower(CAST(value AS VARCHAR)) NOT IN ('nan', '-nan')) GROUP BY ALL)
SELECT variable, y, x, CAST(count(*) AS INTEGER) AS n_years, regr_slope(m, year::DOUBLE) AS slope
FROM am GROUP BY variable, y, x HAVING count(*) >= 2
