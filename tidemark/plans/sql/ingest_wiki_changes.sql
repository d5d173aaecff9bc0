-- Keyword-gated English-wiki changes as raw envelopes, one per change id.
WITH changes AS (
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
),
gated AS (
  SELECT *, sha1(unhex('5e4d8b1a6c9f4e3a9d2b0f7a1c3e5b8d') || encode('wikipedia:' || coalesce(title, '') || '|'
                 || coalesce("user", '') || '|' || coalesce(CAST(ts AS VARCHAR), ''))) AS h
  FROM changes
  WHERE len(list_filter(['war', 'conflict', 'attack', 'bomb', 'bombing', 'missile', 'airstrike',
    'air strike', 'drone strike', 'shelling', 'artillery', 'explosion', 'military', 'troops',
    'soldiers', 'army', 'navy', 'combat', 'battle', 'invasion', 'incursion', 'offensive',
    'ceasefire', 'cease-fire', 'casualty', 'casualties', 'killed', 'wounded', 'dead',
    'death toll', 'genocide', 'massacre', 'atrocity', 'war crime', 'protest', 'demonstration',
    'riot', 'uprising', 'unrest', 'revolt', 'coup', 'coup d''état', 'martial law',
    'state of emergency', 'terrorism', 'terrorist', 'extremist', 'insurgent', 'militia',
    'hostage', 'kidnapping', 'assassination', 'shooting', 'refugee', 'displaced',
    'humanitarian crisis', 'famine', 'sanctions', 'embargo', 'blockade', 'earthquake',
    'tsunami', 'hurricane', 'typhoon', 'cyclone', 'flood', 'wildfire', 'volcanic eruption',
    'landslide', 'nuclear', 'chemical weapon', 'biological weapon'],
    lambda k: contains(lower(title), k))) > 0
),
ided AS (
  SELECT *, substr(h, 1, 8) || '-' || substr(h, 9, 4) || '-5' || substr(h, 14, 3) || '-'
            || lower(printf('%x', (CAST(('0x' || substr(h, 17, 1)) AS INTEGER) & 3) | 8))
            || substr(h, 18, 3) || '-' || substr(h, 21, 12) AS event_id,
         CASE WHEN ts BETWEEN -62135596800 AND 253402300799 THEN to_timestamp(ts) ELSE received_at END AS t
  FROM gated
  QUALIFY row_number() OVER (PARTITION BY h ORDER BY received_at) = 1
)
SELECT event_id, 'wikipedia' AS source, coalesce(comment, '') AS raw_text, title,
       strftime(t AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S')
         || CASE WHEN epoch_us(t) % 1000000 <> 0
                 THEN '.' || lpad(CAST(((epoch_us(t) % 1000000) + 1000000) % 1000000 AS VARCHAR), 6, '0')
                 ELSE '' END || '+00:00' AS "timestamp",
       uri AS source_url,
       {'lat': CAST(NULL AS DOUBLE), 'lon': CAST(NULL AS DOUBLE), 'country_code': CAST(NULL AS VARCHAR),
        'location_name': CAST(NULL AS VARCHAR)} AS geo,
       MAP {'wiki': 'enwiki', 'user': coalesce("user", ''), 'type': coalesce("type", '')} AS metadata,
       received_at AS ingest_ts
FROM ided
