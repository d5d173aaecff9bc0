-- Keyword-gated new posts, each once at its first arrival, at most 100 per
-- aligned minute of arrival, as raw envelopes.
WITH ops AS (
  SELECT repo, commit_seq, received_at, u.op, u.op_pos
  FROM post_commits, LATERAL (SELECT unnest(ops) AS op, generate_subscripts(ops, 1) - 1 AS op_pos) u
),
posts AS (
  SELECT repo, commit_seq, received_at, op_pos, op.path AS path,
         CASE WHEN contains(op.path, '/') THEN substr(op.path, strpos(op.path, '/') + 1) END AS rkey,
         op.record.text AS text
  FROM ops
  WHERE op.action = 'create' AND starts_with(op.path, 'app.bsky.feed.post')
    AND op.record.text IS NOT NULL AND op.record.text <> ''
),
gated AS (
  SELECT *, make_timestamp(CAST(floor(epoch_us(received_at) / 60000000) AS BIGINT) * 60000000) AS window_start
  FROM posts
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
    lambda k: contains(lower(text), k))) > 0
  QUALIFY row_number() OVER (PARTITION BY repo, path ORDER BY received_at, commit_seq, op_pos) = 1
),
capped AS (
  SELECT *, sha1(unhex('5e4d8b1a6c9f4e3a9d2b0f7a1c3e5b8d') || encode('bluesky:' || repo || '/' || path)) AS h
  FROM gated
  QUALIFY row_number() OVER (PARTITION BY window_start ORDER BY received_at, commit_seq, op_pos) <= 100
)
SELECT substr(h, 1, 8) || '-' || substr(h, 9, 4) || '-5' || substr(h, 14, 3) || '-'
         || lower(printf('%x', (CAST(('0x' || substr(h, 17, 1)) AS INTEGER) & 3) | 8))
         || substr(h, 18, 3) || '-' || substr(h, 21, 12) AS event_id,
       'bluesky' AS source, text AS raw_text, CAST(NULL AS VARCHAR) AS title,
       strftime(received_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S')
         || CASE WHEN epoch_us(received_at) % 1000000 <> 0
                 THEN '.' || lpad(CAST(((epoch_us(received_at) % 1000000) + 1000000) % 1000000 AS VARCHAR), 6, '0')
                 ELSE '' END || '+00:00' AS "timestamp",
       CASE WHEN rkey IS NOT NULL AND rkey <> '' THEN 'https://bsky.app/profile/' || repo || '/post/' || rkey END AS source_url,
       {'lat': CAST(NULL AS DOUBLE), 'lon': CAST(NULL AS DOUBLE), 'country_code': CAST(NULL AS VARCHAR),
        'location_name': CAST(NULL AS VARCHAR)} AS geo,
       MAP {'did': repo, 'rkey': rkey} AS metadata,
       received_at AS ingest_ts
FROM capped
