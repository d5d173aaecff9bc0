-- Latest write of every event-table key.
SELECT * FROM event_store
QUALIFY row_number() OVER (PARTITION BY region, time_bucket, event_time, event_id
                           ORDER BY write_version DESC) = 1
