-- Greatest non-empty event date among conflict records dated 425 to 370
-- days before 2026-12-31 (first run: no previous mark).
WITH pages AS (
  SELECT body FROM conflict_pages
  WHERE try(json_type(body)) = 'OBJECT'
    AND (try(json_type(body, '$.status')) IS NULL
         OR (try(json_type(body, '$.status')) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
             AND try(CAST(json_extract(body, '$.status') AS DOUBLE)) = 200)
         OR (try(json_type(body, '$.status')) = 'VARCHAR' AND json_extract_string(body, '$.status') = '200'))
    AND try(json_type(body, '$.data')) = 'ARRAY'
),
recs AS (
  SELECT json_extract_string(u.e, '$.event_date') AS d
  FROM pages, LATERAL (SELECT unnest(CAST(json_extract(body, '$.data') AS JSON[])) AS e) u
  WHERE json_type(u.e) = 'OBJECT'
)
SELECT max(d) FILTER (WHERE d <> '') AS mark
FROM recs
WHERE d BETWEEN strftime(DATE '2026-12-31' - INTERVAL 425 DAY, '%Y-%m-%d')
            AND strftime(DATE '2026-12-31' - INTERVAL 370 DAY, '%Y-%m-%d')
