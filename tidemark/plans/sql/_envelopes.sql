-- Distinct raw messages whose value is a JSON object, as typed envelopes,
-- with the parsed instant of their timestamp text (_tu, naive UTC).
envelopes AS (
  SELECT topic, kafka_partition, kafka_offset AS seq, ingest_ts,
         try(json_extract_string(value, '$.event_id')) AS event_id,
         try(json_extract_string(value, '$.source')) AS source,
         try(json_extract_string(value, '$.raw_text')) AS raw_text,
         try(json_extract_string(value, '$.title')) AS title,
         try(json_extract_string(value, '$.timestamp')) AS "timestamp",
         try(json_extract_string(value, '$.source_url')) AS source_url,
         CASE WHEN try(json_type(value, '$.geo.lat')) IN ('DOUBLE', 'BIGINT', 'UBIGINT')
              THEN try(CAST(json_extract(value, '$.geo.lat') AS DOUBLE)) END AS lat,
         CASE WHEN try(json_type(value, '$.geo.lon')) IN ('DOUBLE', 'BIGINT', 'UBIGINT')
              THEN try(CAST(json_extract(value, '$.geo.lon') AS DOUBLE)) END AS lon,
         try(json_extract_string(value, '$.geo.country_code')) AS country_code,
         try(json_extract_string(value, '$.geo.location_name')) AS location_name,
         CASE WHEN try(json_type(value, '$.metadata')) = 'OBJECT'
              THEN try(json_extract_string(value, '$.metadata.event_code')) END AS m_event_code,
         CASE WHEN try(json_type(value, '$.metadata')) = 'OBJECT'
              THEN try(json_extract_string(value, '$.metadata.event_type')) END AS m_event_type,
         CASE WHEN try(json_type(value, '$.metadata')) = 'OBJECT'
              THEN try(json_extract_string(value, '$.metadata.goldstein_scale')) END AS m_goldstein,
         CASE WHEN try(json_type(value, '$.metadata')) = 'OBJECT'
              THEN try(json_extract_string(value, '$.metadata.fatalities')) END AS m_fatalities
  FROM (SELECT DISTINCT ON (topic, kafka_partition, kafka_offset) * FROM raw_messages) m
  WHERE try(json_type(value)) = 'OBJECT'
),
parts AS (
  SELECT *, regexp_extract("timestamp",
    '^(\d{4})-?(\d{2})-?(\d{2})(?:[T ](\d{2})(?::?(\d{2})(?::?(\d{2})(?:[.,](\d{1,9}))?)?)?)?(Z|[+-]\d{2}(?::?\d{2})?)?$',
    ['y', 'mo', 'd', 'h', 'mi', 's', 'f', 'z']) AS p
  FROM envelopes
),
timed AS (
  SELECT * EXCLUDE (p),
    CAST(TRY_CAST(
      CASE WHEN p.y <> '' THEN
        p.y || '-' || p.mo || '-' || p.d || ' ' || coalesce(nullif(p.h, ''), '00') || ':'
        || coalesce(nullif(p.mi, ''), '00') || ':' || coalesce(nullif(p.s, ''), '00')
        || CASE WHEN p.f = '' THEN '' ELSE '.' || rpad(left(p.f, 6), 6, '0') END
        || CASE WHEN p.z IN ('', 'Z') THEN '+00:00'
                WHEN length(replace(p.z, ':', '')) = 3 THEN replace(p.z, ':', '') || ':00'
                ELSE left(replace(p.z, ':', ''), 3) || ':' || right(replace(p.z, ':', ''), 2) END
      END AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS TIMESTAMP) AS _tu
  FROM parts
)
