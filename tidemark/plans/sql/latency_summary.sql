-- Per probe run: counts, miss rate and sorted-position latency statistics.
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
),
d AS (
  SELECT run_id, (epoch_us(landed_at) - epoch_us(sent_at)) / 1000.0 AS ms FROM firsts
),
ranked AS (
  SELECT run_id, ms, row_number() OVER (PARTITION BY run_id ORDER BY ms) - 1 AS i,
         count(*) OVER (PARTITION BY run_id) AS n
  FROM d WHERE ms IS NOT NULL
),
picks AS (
  SELECT run_id,
         max(CASE WHEN i = n // 2 THEN ms END) AS median_ms,
         max(CASE WHEN i = floor(n * 0.95) AND n >= 20 THEN ms END) AS p95_ms,
         max(CASE WHEN i = floor(n * 0.99) AND n >= 100 THEN ms END) AS p99_ms
  FROM ranked GROUP BY run_id
),
counts AS (
  SELECT run_id, count(ms) AS measured, count(*) - count(ms) AS missed,
         min(ms) AS min_ms, max(ms) AS max_ms, avg(ms) AS mean_ms
  FROM d GROUP BY run_id
)
SELECT c.run_id, CAST(measured AS BIGINT) AS measured, CAST(missed AS BIGINT) AS missed,
       round(CAST(missed AS DOUBLE) * 100 / (measured + missed), 2) AS miss_pct,
       round(min_ms, 2) AS min_ms, round(max_ms, 2) AS max_ms, round(mean_ms, 2) AS mean_ms,
       round(median_ms, 2) AS median_ms, round(p95_ms, 2) AS p95_ms, round(p99_ms, 2) AS p99_ms
FROM counts c LEFT JOIN picks p USING (run_id)
