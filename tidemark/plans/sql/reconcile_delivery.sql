-- Per sent probe, milliseconds to its first landing within 30 seconds.
WITH sent AS (
  SELECT run_id, event_id, min("at") AS sent_at FROM probe_log WHERE kind = 'sent'
  GROUP BY run_id, event_id
),
firsts AS (
  SELECT s.run_id, s.event_id, s.sent_at, min(l."at") AS landed_at
  FROM sent s LEFT JOIN probe_log l
    ON l.kind = 'landed' AND l.run_id = s.run_id AND l.event_id = s.event_id
   AND l."at" >= s.sent_at AND l."at" <= s.sent_at + INTERVAL 30 SECOND
  GROUP BY s.run_id, s.event_id, s.sent_at
)
SELECT run_id, event_id,
       CAST((epoch_us(landed_at) - epoch_us(sent_at)) / 1000.0 AS DOUBLE) AS latency_ms,
       landed_at IS NULL AS timed_out
FROM firsts
