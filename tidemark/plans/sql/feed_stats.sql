-- Working-set total, sorted distinct sources and the last live arrival's timestamp text.
WITH {live}
SELECT count(*) AS total,
       list_sort(list_distinct(list(source) FILTER (WHERE source IS NOT NULL))) AS sources,
       CAST(len(list_distinct(list(source) FILTER (WHERE source IS NOT NULL))) AS INTEGER) AS active_sources,
       arg_max("timestamp", (ingest_ts, kafka_partition, kafka_offset)) FILTER (WHERE origin = 'live') AS last_event_time
FROM ws
