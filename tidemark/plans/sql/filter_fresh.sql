-- Envelopes that pass the freshness gate at 2026-12-31T00:00:00Z.
WITH {envelopes}
SELECT topic, kafka_partition, seq, event_id, source
FROM timed
WHERE source = 'acled'
   OR (NOT coalesce(year(_tu) < 2026 OR _tu < TIMESTAMP '2026-12-31 00:00:00' - INTERVAL 45 DAY, false)
       AND NOT coalesce(source = 'wikipedia'
                        AND regexp_matches(coalesce(title, ''), '\b(19\d{2}|20[0-1]\d|202[0-4])\b'), false))
