-- Severity of parsed enriched messages from Goldstein or fatalities plus the
-- class bonus, clamped to 1..10.
WITH msgs AS (
  SELECT DISTINCT ON (topic, kafka_partition, kafka_offset) * FROM enriched_messages
),
live AS (
  SELECT topic, kafka_partition, kafka_offset,
         try(json_extract_string(value, '$.source')) AS source,
         try(json_extract_string(value, '$.event_type')) AS event_type,
         CASE WHEN try(json_type(value, '$.metadata')) = 'OBJECT'
              THEN try(json_extract_string(value, '$.metadata.goldstein_scale')) END AS g_txt,
         CASE WHEN try(json_type(value, '$.metadata')) = 'OBJECT'
              THEN try(json_extract_string(value, '$.metadata.fatalities')) END AS f_txt
  FROM msgs WHERE try(json_type(value)) = 'OBJECT'
),
parsed AS (
  SELECT *,
    CASE WHEN regexp_full_match(coalesce(g_txt, ''), '\s*[+-]?((\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?|(?i:nan|inf|infinity))\s*')
         THEN TRY_CAST(trim(g_txt) AS DOUBLE) END AS g,
    CASE WHEN regexp_full_match(coalesce(f_txt, ''), '\s*[+-]?\d+\s*')
         THEN TRY_CAST(trim(f_txt) AS BIGINT) END AS f
  FROM live
),
based AS (
  SELECT *,
    CASE WHEN source = 'gdelt' THEN
           CASE WHEN g IS NULL THEN 5 WHEN isnan(g) THEN 4 WHEN g < -8 THEN 9 WHEN g < -5 THEN 7
                WHEN g < -2 THEN 6 ELSE 4 END
         WHEN source = 'acled' THEN
           CASE WHEN f IS NULL THEN 5 WHEN f > 50 THEN 10 WHEN f > 20 THEN 9 WHEN f > 10 THEN 8
                WHEN f > 5 THEN 7 WHEN f > 0 THEN 6 ELSE 4 END
         ELSE 5 END AS base
  FROM parsed
)
SELECT topic, kafka_partition, kafka_offset,
       CAST(greatest(1, least(10, base + CASE WHEN event_type = 'terrorism' THEN 2
                                              WHEN event_type = 'conflict' THEN 1 ELSE 0 END)) AS INTEGER) AS severity
FROM based
