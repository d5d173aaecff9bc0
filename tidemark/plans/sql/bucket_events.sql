-- Compacted events of region europe in hour 2026-12-20T14, newest 1000, as results.
WITH rows AS (
  SELECT * FROM event_store
  QUALIFY row_number() OVER (PARTITION BY region, time_bucket, event_time, event_id
                             ORDER BY write_version DESC) = 1
),
top AS (
  SELECT * FROM rows WHERE region = 'europe' AND time_bucket = '2026-12-20T14'
  ORDER BY event_time DESC, event_id LIMIT 1000
)
SELECT coalesce(event_id, '') AS event_id,
       CASE WHEN source IS NULL OR source = '' THEN 'unknown' ELSE source END AS source,
       CASE WHEN event_type IS NULL OR event_type = '' THEN 'other' ELSE event_type END AS event_type,
       title, coalesce(raw_text, '') AS raw_text,
       strftime(event_time AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S')
         || CASE WHEN epoch_us(event_time) % 1000000 <> 0
                 THEN '.' || lpad(CAST(((epoch_us(event_time) % 1000000) + 1000000) % 1000000 AS VARCHAR), 6, '0')
                 ELSE '' END AS "timestamp",
       source_url,
       {'lat': lat, 'lon': lon, 'country_code': country_code, 'location_name': location_name} AS geo,
       CASE WHEN confidence IS NULL OR confidence = 0 THEN 0.0 ELSE confidence END AS confidence,
       CAST(CASE WHEN severity IS NULL OR severity = 0 THEN 1 ELSE severity END AS INTEGER) AS severity,
       CAST([] AS VARCHAR[]) AS entities
FROM top
