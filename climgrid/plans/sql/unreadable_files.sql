SELECT f.uri, f.size_bytes,
       CASE WHEN NOT f.uri LIKE '%.nc' THEN 'not_netcdf'
            WHEN v.uri IS NULL THEN 'no_header'
            WHEN NOT v.has_known THEN 'no_known_variable' END AS reason
FROM nc_files f
LEFT JOIN (SELECT uri, bool_or(name IN ('tasmin', 'tasmax', 'pr')) AS has_known
           FROM nc_variables GROUP BY uri) v ON f.uri = v.uri
WHERE NOT f.uri LIKE '%.nc' OR v.uri IS NULL OR NOT v.has_known
