-- Parsed values of the distinct enriched messages, and the first located
-- live copy of every event id.
live AS (
  SELECT topic, kafka_partition, kafka_offset, ingest_ts, value,
         try(json_extract_string(value, '$.event_id')) AS event_id,
         try(json_extract_string(value, '$.source')) AS source,
         try(json_extract_string(value, '$.title')) AS title,
         try(json_extract_string(value, '$.raw_text')) AS raw_text,
         try(json_extract_string(value, '$.timestamp')) AS "timestamp",
         try(json_extract_string(value, '$.source_url')) AS source_url,
         try(json_extract_string(value, '$.event_type')) AS event_type,
         CASE WHEN try(json_type(value, '$.severity')) IN ('BIGINT', 'UBIGINT')
              THEN try(CAST(json_extract(value, '$.severity') AS INTEGER)) END AS severity,
         CASE WHEN try(json_type(value, '$.geo.lat')) IN ('DOUBLE', 'BIGINT', 'UBIGINT')
              THEN try(CAST(json_extract(value, '$.geo.lat') AS DOUBLE)) END AS lat,
         CASE WHEN try(json_type(value, '$.geo.lon')) IN ('DOUBLE', 'BIGINT', 'UBIGINT')
              THEN try(CAST(json_extract(value, '$.geo.lon') AS DOUBLE)) END AS lon,
         try(json_extract_string(value, '$.geo.country_code')) AS country_code,
         try(json_extract_string(value, '$.geo.location_name')) AS location_name
  FROM (SELECT DISTINCT ON (topic, kafka_partition, kafka_offset) * FROM enriched_messages) m
  WHERE try(json_type(value)) = 'OBJECT'
),
kept AS (
  SELECT * FROM live
  WHERE lat IS NOT NULL AND lon IS NOT NULL AND event_id IS NOT NULL AND event_id <> ''
  QUALIFY row_number() OVER (PARTITION BY event_id
                             ORDER BY ingest_ts, kafka_partition, kafka_offset, topic) = 1
),
history AS (
  SELECT coalesce(event_id, '') AS event_id,
         CASE WHEN source IS NULL OR source = '' THEN 'unknown' ELSE source END AS source,
         CASE WHEN event_type IS NULL OR event_type = '' THEN 'other' ELSE event_type END AS event_type,
         CAST(CASE WHEN severity IS NULL OR severity = 0 THEN 1 ELSE severity END AS INTEGER) AS severity,
         strftime(event_time AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S')
           || CASE WHEN epoch_us(event_time) % 1000000 <> 0
                   THEN '.' || lpad(CAST(((epoch_us(event_time) % 1000000) + 1000000) % 1000000 AS VARCHAR), 6, '0')
                   ELSE '' END AS "timestamp",
         lat, lon, location_name, country_code, title, coalesce(raw_text, '') AS raw_text, source_url
  FROM event_store
  QUALIFY row_number() OVER (PARTITION BY region, time_bucket, event_time, event_id
                             ORDER BY write_version DESC) = 1
),
ws AS (
  SELECT * EXCLUDE (prio) FROM (
    SELECT event_id, 'live' AS origin, source, event_type, severity, "timestamp", lat, lon,
           location_name, country_code, title, raw_text, source_url, ingest_ts, kafka_partition,
           kafka_offset, 0 AS prio
    FROM kept
    UNION ALL
    SELECT event_id, 'history', source, event_type, severity, "timestamp", lat, lon,
           location_name, country_code, title, raw_text, source_url, NULL, NULL, NULL, 1
    FROM history WHERE lat IS NOT NULL AND lon IS NOT NULL
  ) u
  WHERE event_id IS NOT NULL AND event_id <> ''
  QUALIFY row_number() OVER (PARTITION BY event_id
                             ORDER BY prio, "timestamp" DESC NULLS LAST, source DESC NULLS LAST, lat, lon) = 1
)
