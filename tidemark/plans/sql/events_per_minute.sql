-- Kept live events per minute of arrival, idle minutes as zero.
WITH {live},
counts AS (
  SELECT date_trunc('minute', ingest_ts) AS minute_start, count(*) AS events FROM kept GROUP BY 1
),
spine AS (
  SELECT unnest(generate_series(min(minute_start), max(minute_start), INTERVAL 1 MINUTE)) AS minute_start
  FROM counts
)
SELECT s.minute_start, coalesce(c.events, 0) AS events
FROM spine s LEFT JOIN counts c USING (minute_start)
