SELECT uri, TRY_CAST(NULLIF(regexp_extract(uri, '_(2[01][0-9]{2}).', 1), '') AS INTEGER) AS year,
       CASE WHEN TRY_CAST(NULLIF(regexp_extract(uri, '_(2[01][0-9]{2}).', 1), '') AS INTEGER) IS NOT NULL THEN make_timestamp(TRY_CAST(NULLIF(regexp_extract(uri, '_(2[01][0-9]{2}).', 1), '') AS INTEGER), 1, 1, 0, 0, 0) END AS year_start
FROM nc_files
