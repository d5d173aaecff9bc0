-- The last 5000 live events by arrival, numbered in arrival order.
WITH {live},
last AS (
  SELECT * FROM live ORDER BY ingest_ts DESC, kafka_partition DESC, kafka_offset DESC, topic DESC LIMIT 5000
)
SELECT kafka_partition, kafka_offset, event_id,
       CAST(row_number() OVER (ORDER BY ingest_ts, kafka_partition, kafka_offset, topic) AS INTEGER) AS pos
FROM last
