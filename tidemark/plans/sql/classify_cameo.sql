-- Class and confidence of coded events from the first two characters of
-- the trimmed event code.
WITH {envelopes},
coded AS (
  SELECT topic, kafka_partition, seq, event_code, left(event_code, 2) AS p
  FROM (SELECT *, trim(coalesce(m_event_code, ''), E' \t\n\r\x0B\x0C\x1C\x1D\x1E\x1F') AS event_code
        FROM envelopes WHERE source = 'gdelt')
)
SELECT topic, kafka_partition, seq, event_code,
       CASE WHEN p IN ('18', '19', '20') THEN 'conflict' WHEN p = '14' THEN 'protest'
            WHEN p IN ('01', '02', '03', '04', '05', '06', '07', '08') THEN 'political'
            ELSE 'other' END AS event_type,
       CAST(CASE WHEN p IN ('18', '19', '20') THEN 0.90 WHEN p = '14' THEN 0.85
            WHEN p IN ('01', '02', '03', '04', '05', '06', '07', '08') THEN 0.70
            ELSE 0.30 END AS DOUBLE) AS confidence
FROM coded
