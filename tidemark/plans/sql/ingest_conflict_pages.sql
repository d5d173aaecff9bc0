-- Conflict-data records dated 425 to 370 days before 2026-12-31 as raw
-- envelopes, one per record id from the latest page.
WITH pages AS (
  SELECT fetched_at, page_no, body FROM conflict_pages
  WHERE try(json_type(body)) = 'OBJECT'
    AND (try(json_type(body, '$.status')) IS NULL
         OR (try(json_type(body, '$.status')) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
             AND try(CAST(json_extract(body, '$.status') AS DOUBLE)) = 200)
         OR (try(json_type(body, '$.status')) = 'VARCHAR' AND json_extract_string(body, '$.status') = '200'))
    AND try(json_type(body, '$.data')) = 'ARRAY'
),
elems AS (
  SELECT fetched_at, page_no, u.e, u.pos
  FROM pages, LATERAL (SELECT unnest(CAST(json_extract(body, '$.data') AS JSON[])) AS e,
                              generate_subscripts(CAST(json_extract(body, '$.data') AS JSON[]), 1) - 1 AS pos) u
),
recs AS (
  SELECT fetched_at, page_no, pos,
         json_extract_string(e, '$.event_id_cnty') AS id, json_extract_string(e, '$.event_date') AS d,
         json_extract_string(e, '$.event_type') AS et, json_extract_string(e, '$.sub_event_type') AS st,
         json_extract_string(e, '$.actor1') AS a1, json_extract_string(e, '$.actor2') AS a2,
         json_extract_string(e, '$.iso') AS iso, json_extract_string(e, '$.country') AS country,
         json_extract_string(e, '$.latitude') AS lat_t, json_extract_string(e, '$.longitude') AS lon_t,
         json_extract_string(e, '$.fatalities') AS fat, json_extract_string(e, '$.notes') AS notes,
         json_extract_string(e, '$.source') AS src, json_extract_string(e, '$.source_scale') AS scale
  FROM elems WHERE json_type(e) = 'OBJECT'
),
win AS (
  SELECT * FROM recs
  WHERE d BETWEEN strftime(DATE '2026-12-31' - INTERVAL 425 DAY, '%Y-%m-%d')
              AND strftime(DATE '2026-12-31' - INTERVAL 370 DAY, '%Y-%m-%d')
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, page_no DESC, pos) = 1
),
shaped AS (
  SELECT *, coalesce(et, '') AS t, coalesce(a1, '') AS x1, coalesce(a2, '') AS x2,
         sha1(unhex('5e4d8b1a6c9f4e3a9d2b0f7a1c3e5b8d') || encode('acled:' || coalesce(id, ''))) AS h
  FROM win
),
titled AS (
  SELECT *, CASE WHEN x1 <> '' AND x2 <> '' THEN t || ': ' || x1 || ' vs ' || x2
                 WHEN x1 <> '' THEN t || ': ' || x1 ELSE t END AS title
  FROM shaped
)
SELECT substr(h, 1, 8) || '-' || substr(h, 9, 4) || '-5' || substr(h, 14, 3) || '-'
         || lower(printf('%x', (CAST(('0x' || substr(h, 17, 1)) AS INTEGER) & 3) | 8))
         || substr(h, 18, 3) || '-' || substr(h, 21, 12) AS event_id,
       'acled' AS source,
       CASE WHEN notes IS NOT NULL AND notes <> '' THEN notes ELSE title END AS raw_text,
       title,
       d || 'T00:00:00+00:00' AS "timestamp",
       CASE WHEN coalesce(country, '') <> '' AND coalesce(d, '') <> ''
            THEN 'https://acleddata.com/dashboard/#/dashboard?country=' || url_encode(country) || '&event_date=' || d
            ELSE 'https://acleddata.com/dashboard/' END AS source_url,
       {'lat': CASE WHEN regexp_full_match(coalesce(lat_t, ''), '\s*[+-]?((\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?|(?i:nan|inf|infinity))\s*')
                    THEN TRY_CAST(trim(lat_t) AS DOUBLE) END,
        'lon': CASE WHEN regexp_full_match(coalesce(lon_t, ''), '\s*[+-]?((\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?|(?i:nan|inf|infinity))\s*')
                    THEN TRY_CAST(trim(lon_t) AS DOUBLE) END,
        'country_code': iso, 'location_name': country} AS geo,
       MAP {'event_type': t, 'sub_event_type': st, 'actor1': x1, 'actor2': x2,
            'fatalities': CASE WHEN regexp_full_match(coalesce(fat, ''), '\s*[+-]?\d+\s*')
                               THEN CAST(CAST(trim(fat) AS BIGINT) AS VARCHAR) END,
            'source_scale': scale, 'source_publication': coalesce(src, '')} AS metadata,
       fetched_at AS ingest_ts
FROM titled
