-- English-wiki change messages and their fields.
SELECT received_at,
       try(json_extract_string(data, '$.title')) AS title,
       try(json_extract_string(data, '$.comment')) AS comment,
       try(json_extract_string(data, '$.user')) AS "user",
       try(json_extract_string(data, '$.type')) AS "type",
       CASE WHEN try(json_type(data, '$.timestamp')) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN CAST(trunc(CAST(json_extract(data, '$.timestamp') AS DOUBLE)) AS BIGINT) END AS ts,
       try(json_extract_string(data, '$.meta.uri')) AS uri
FROM wiki_changes
WHERE event = 'message' AND try(json_type(data)) = 'OBJECT'
  AND try(json_type(data, '$.wiki')) = 'VARCHAR' AND try(json_extract_string(data, '$.wiki')) = 'enwiki'
