SELECT v.uri, ordinal, name, dtype, dims, shape, CAST(len(attrs) AS INTEGER) AS n_attrs,
       list_filter(attrs, lambda a: a.name = '_FillValue')[1].value AS fill_text,
       TRY_CAST(trim(split_part(list_filter(attrs, lambda a: a.name = '_FillValue')[1].value, ',', 1)) AS DOUBLE)::FLOAT AS fill_value
FROM nc_variables v
WHERE v.uri IN (SELECT uri FROM nc_files WHERE uri LIKE '%.nc')
