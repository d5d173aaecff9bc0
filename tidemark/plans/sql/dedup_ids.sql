-- First located live copy of every event id.
WITH {live}
SELECT event_id, kafka_partition, kafka_offset FROM kept
