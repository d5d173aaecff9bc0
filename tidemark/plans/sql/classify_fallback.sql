-- Event type of parsed live events, filled from a second rule set when empty.
WITH msgs AS (SELECT DISTINCT ON (topic, kafka_partition, kafka_offset) * FROM enriched_messages),
live AS (
  SELECT kafka_partition, kafka_offset,
         try(json_extract_string(value, '$.source')) AS source,
         try(json_extract_string(value, '$.event_type')) AS event_type,
         lower(coalesce(CASE WHEN try(json_type(value, '$.metadata')) = 'OBJECT'
                             THEN try(json_extract_string(value, '$.metadata.event_type')) END, '')) AS label,
         coalesce(CASE WHEN try(json_type(value, '$.metadata')) = 'OBJECT'
                       THEN coalesce(try(json_extract_string(value, '$.metadata.event_code')),
                                     try(json_extract_string(value, '$.metadata.EventCode'))) END, '') AS code,
         lower(coalesce(try(json_extract_string(value, '$.title')), '') || ' '
               || coalesce(try(json_extract_string(value, '$.raw_text')), '')) AS hay
  FROM msgs WHERE try(json_type(value)) = 'OBJECT'
)
SELECT kafka_partition, kafka_offset,
  CASE WHEN event_type IS NOT NULL AND event_type <> '' THEN event_type
       WHEN source = 'acled' THEN
         CASE WHEN contains(label, 'protest') OR contains(label, 'riot') THEN 'protest'
              WHEN contains(label, 'battle') OR contains(label, 'violence') OR contains(label, 'armed') THEN 'conflict'
              WHEN contains(label, 'explosion') OR contains(label, 'remote') THEN 'terrorism'
              WHEN contains(label, 'strategic') THEN 'political' ELSE 'conflict' END
       WHEN source = 'gdelt' THEN
         CASE WHEN left(code, 2) = '14' THEN 'protest'
              WHEN left(code, 2) IN ('17', '18', '19') THEN 'conflict'
              WHEN left(code, 2) = '20' THEN 'terrorism' ELSE 'political' END
       WHEN regexp_matches(hay, '\b(earthquake|tsunami|hurricane|typhoon|flood|wildfire|eruption)\b') THEN 'disaster'
       WHEN regexp_matches(hay, '\b(protest|riot|demonstration|march|unrest)\b') THEN 'protest'
       WHEN regexp_matches(hay, '\b(terror|bomb|attack|explosion|assassinat|hostage|suicide)\b') THEN 'terrorism'
       WHEN regexp_matches(hay, '\b(war|conflict|missile|airstrike|troops|soldiers|invasion|offensive|combat|battle|ceasefire)\b') THEN 'conflict'
       WHEN regexp_matches(hay, '\b(election|sanction|treaty|parliament|summit|diplomat)\b') THEN 'political'
       ELSE 'other' END AS event_type
FROM live
