-- Envelopes kept by the rate cap: first 100 bluesky per minute and 100
-- wikipedia per 30 seconds of arrival; other sources pass.
WITH {envelopes},
w AS (
  SELECT topic, kafka_partition, seq, source, ingest_ts,
         CASE source WHEN 'bluesky' THEN 60 WHEN 'wikipedia' THEN 30 END AS period
  FROM envelopes
),
s AS (
  SELECT *, CASE WHEN period IS NOT NULL THEN
              make_timestamp(CAST(floor(epoch_us(ingest_ts) / (period * 1000000)) AS BIGINT) * period * 1000000)
            END AS window_start
  FROM w
)
SELECT topic, kafka_partition, seq, source, window_start FROM s
WHERE period IS NULL
UNION ALL
SELECT topic, kafka_partition, seq, source, window_start FROM (
  SELECT *, row_number() OVER (PARTITION BY source, window_start
                               ORDER BY ingest_ts, seq, kafka_partition, topic) AS rn
  FROM s WHERE period IS NOT NULL
) WHERE rn <= 100
