-- Processed, stale, non-Latin, checked, duplicate, distinct and written
-- envelope counts of the main consumer run at 2026-12-31T00:00:00Z.
WITH {envelopes},
flags AS (
  SELECT *,
    (source = 'acled'
     OR (NOT coalesce(year(_tu) < 2026 OR _tu < TIMESTAMP '2026-12-31 00:00:00' - INTERVAL 45 DAY, false)
         AND NOT coalesce(source = 'wikipedia'
                          AND regexp_matches(coalesce(title, ''), '\b(19\d{2}|20[0-1]\d|202[0-4])\b'), false))
    ) IS TRUE AS fresh,
    substr(coalesce(title, '') || ' ' || coalesce(raw_text, ''), 1, 400) AS sample
  FROM timed
),
counted AS (
  SELECT *, length(regexp_replace(sample, '[^A-Za-z]', '', 'g')) AS l,
         length(regexp_replace(sample,
           '[^\x{0400}-\x{04FF}\x{0590}-\x{05FF}\x{0600}-\x{06FF}\x{0900}-\x{097F}\x{0E00}-\x{0E7F}\x{3040}-\x{30FF}\x{3400}-\x{4DBF}\x{4E00}-\x{9FFF}\x{AC00}-\x{D7AF}]',
           '', 'g')) AS n
  FROM flags
),
checked AS (
  SELECT *, NOT ((n > 5 AND n * 10 > l * 3) OR l < 5) AS latin,
         left(sha256(
           lower(regexp_replace(
             CASE WHEN title IS NOT NULL AND title <> '' THEN title
                  ELSE substr(coalesce(raw_text, ''), 1, 100) END,
             '^[\s\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$',
             '', 'g'))
           || '|' || coalesce(source, '') || '|'
           || coalesce(strftime(_tu, '%Y-%m-%dT%H'), 'unknown')), 16) AS h
  FROM counted
)
SELECT count(*) AS processed,
       count(*) FILTER (WHERE NOT fresh) AS stale,
       count(*) FILTER (WHERE fresh AND NOT latin) AS non_latin,
       count(*) FILTER (WHERE fresh AND latin) AS dedup_checked,
       count(*) FILTER (WHERE fresh AND latin) - count(DISTINCT h) FILTER (WHERE fresh AND latin) AS duplicates,
       count(DISTINCT h) FILTER (WHERE fresh AND latin) AS distinct_keys,
       count(DISTINCT h) FILTER (WHERE fresh AND latin) AS written
FROM checked
