SELECT uri, day, TRY_CAST(NULLIF(regexp_extract(uri, '_(2[01][0-9]{2}).', 1), '') AS INTEGER) AS year, COALESCE((date_diff('day', DATE '1970-01-01', make_date(TRY_CAST(NULLIF(regexp_extract(uri, '_(2[01][0-9]{2}).', 1), '') AS INTEGER), 1, 1)) + day)::BIGINT * 86400000, day::BIGINT) AS instant, CASE WHEN TRY_CAST(NULLIF(regexp_extract(uri, '_(2[01][0-9]{2}).', 1), '') AS INTEGER) IS NOT NULL THEN epoch_ms((date_diff('day', DATE '1970-01-01', make_date(TRY_CAST(NULLIF(regexp_extract(uri, '_(2[01][0-9]{2}).', 1), '') AS INTEGER), 1, 1)) + day)::BIGINT * 86400000) END AS ts
FROM (SELECT DISTINCT uri, day FROM cell_values)
