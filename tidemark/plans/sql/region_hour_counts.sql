-- Compacted events per region and hour bucket over the 168 hours ending at 2026-12-31T00.
WITH rows AS (
  SELECT * FROM event_store
  QUALIFY row_number() OVER (PARTITION BY region, time_bucket, event_time, event_id
                             ORDER BY write_version DESC) = 1
)
SELECT region, time_bucket, count(*) AS events FROM rows
WHERE time_bucket >= strftime(TIMESTAMP '2026-12-31 00:00:00' - INTERVAL 167 HOUR, '%Y-%m-%dT%H')
  AND time_bucket <= '2026-12-31T00'
GROUP BY region, time_bucket
