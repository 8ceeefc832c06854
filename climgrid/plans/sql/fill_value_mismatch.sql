WITH hv AS (
    SELECT uri, variable,
           TRY_CAST(trim(split_part(fill_text, ',', 1)) AS DOUBLE)::FLOAT AS header_fill
    FROM (SELECT uri, name AS variable,
                 list_filter(attrs, lambda a: a.name = '_FillValue')[1].value AS fill_text,
                 row_number() OVER (PARTITION BY uri, name ORDER BY ordinal) AS rn
          FROM nc_variables) WHERE rn = 1)
SELECT c.uri, c.variable, c.fill_value AS cell_fill, hv.header_fill, count(*) AS n_rows
FROM cell_values c JOIN hv ON c.uri = hv.uri AND c.variable = hv.variable
WHERE c.fill_value::FLOAT IS DISTINCT FROM hv.header_fill::FLOAT
GROUP BY c.uri, c.variable, c.fill_value, hv.header_fill
