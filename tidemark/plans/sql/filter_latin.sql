-- Envelopes written mainly in Latin script, with their letter counts.
WITH {envelopes},
counted AS (
  SELECT topic, kafka_partition, seq, event_id,
         substr(coalesce(title, '') || ' ' || coalesce(raw_text, ''), 1, 400) AS sample
  FROM envelopes
),
c2 AS (
  SELECT *, CAST(length(regexp_replace(sample, '[^A-Za-z]', '', 'g')) AS INTEGER) AS latin,
         CAST(length(regexp_replace(sample,
           '[^\x{0400}-\x{04FF}\x{0590}-\x{05FF}\x{0600}-\x{06FF}\x{0900}-\x{097F}\x{0E00}-\x{0E7F}\x{3040}-\x{30FF}\x{3400}-\x{4DBF}\x{4E00}-\x{9FFF}\x{AC00}-\x{D7AF}]',
           '', 'g')) AS INTEGER) AS non_latin
  FROM counted
)
SELECT topic, kafka_partition, seq, event_id, latin, non_latin
FROM c2
WHERE NOT ((non_latin > 5 AND non_latin * 10 > latin * 3) OR latin < 5)
