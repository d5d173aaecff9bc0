-- Links between consecutive kept live events (last 200 by arrival) of the same source.
WITH {live},
last AS (
  SELECT * FROM kept ORDER BY ingest_ts DESC, kafka_partition DESC, kafka_offset DESC, topic DESC LIMIT 200
),
nxt AS (
  SELECT event_id AS from_event_id, source,
         lead(event_id) OVER (ORDER BY ingest_ts, kafka_partition, kafka_offset, topic) AS to_event_id,
         lead(source) OVER (ORDER BY ingest_ts, kafka_partition, kafka_offset, topic) AS next_source
  FROM last
)
SELECT from_event_id, to_event_id, source FROM nxt
WHERE to_event_id IS NOT NULL AND source IS NOT NULL AND source = next_source
