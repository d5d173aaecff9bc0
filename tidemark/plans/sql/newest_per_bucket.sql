-- The newest 76 rows of every region-hour of the compacted event table.
WITH rows AS (
  SELECT * FROM event_store
  QUALIFY row_number() OVER (PARTITION BY region, time_bucket, event_time, event_id
                             ORDER BY write_version DESC) = 1
)
SELECT region, time_bucket, event_time, event_id, CAST(rank AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY region, time_bucket
                               ORDER BY event_time DESC, event_id) AS rank
  FROM rows
) WHERE rank <= 76
