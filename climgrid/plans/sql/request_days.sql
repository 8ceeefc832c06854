WITH rd AS (
    SELECT request_id, kind, uri, box_id, point_id, days,
           CAST(i - 1 AS INTEGER) AS seq, days[i] AS requested,
           TRY_CAST(trunc(days[i]) AS INTEGER) AS day
    FROM (SELECT *, generate_subscripts(days, 1) AS i FROM extract_requests))
SELECT request_id, seq, requested, day FROM rd
