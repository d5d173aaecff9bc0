-- Class and confidence of conflict-data records from their exact
-- lower-cased event-type label.
WITH {envelopes}
SELECT topic, kafka_partition, seq, lower(m_event_type) AS label,
       CASE lower(m_event_type)
         WHEN 'battles' THEN 'conflict' WHEN 'violence against civilians' THEN 'conflict'
         WHEN 'explosions/remote violence' THEN 'conflict' WHEN 'riots' THEN 'protest'
         WHEN 'protests' THEN 'protest' WHEN 'strategic developments' THEN 'political'
         ELSE 'other' END AS event_type,
       CAST(CASE WHEN lower(m_event_type) IN ('battles', 'violence against civilians',
              'explosions/remote violence', 'riots', 'protests', 'strategic developments')
            THEN 0.90 ELSE 0.30 END AS DOUBLE) AS confidence
FROM envelopes WHERE source = 'acled'
