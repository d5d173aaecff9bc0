-- First arrival of every story hash (key text, source and UTC hour).
WITH {envelopes},
hashed AS (
  SELECT topic, kafka_partition, seq, event_id, ingest_ts,
         left(sha256(
           lower(regexp_replace(
             CASE WHEN title IS NOT NULL AND title <> '' THEN title
                  ELSE substr(coalesce(raw_text, ''), 1, 100) END,
             '^[\s\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$',
             '', 'g'))
           || '|' || coalesce(source, '') || '|'
           || coalesce(strftime(_tu, '%Y-%m-%dT%H'), 'unknown')), 16) AS dedupe_hash
  FROM timed
)
SELECT topic, kafka_partition, seq, event_id, dedupe_hash
FROM hashed
QUALIFY row_number() OVER (PARTITION BY dedupe_hash
                           ORDER BY ingest_ts, seq, kafka_partition, topic) = 1
