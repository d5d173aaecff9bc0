-- Entity names of parsed enriched messages that neither the gazetteer nor any
-- past lookup answers, with occurrences and distinct messages.
WITH gaz AS (SELECT DISTINCT lower(name) AS key FROM places WHERE layer IN ('base', 'learned')),
asked AS (
  SELECT DISTINCT lower(regexp_replace(name, '^[\s\x{1c}-\x{1f}\x{85}\x{a0}\x{3000}]+|[\s\x{1c}-\x{1f}\x{85}\x{a0}\x{3000}]+$', '', 'g')) AS key
  FROM place_lookups
),
msgs AS (
  SELECT DISTINCT ON (topic, kafka_partition, kafka_offset) * FROM enriched_messages
),
occ AS (
  SELECT topic, kafka_partition, kafka_offset,
         lower(regexp_replace(CAST(u.name AS VARCHAR), '^[\s\x{1c}-\x{1f}\x{85}\x{a0}\x{3000}]+|[\s\x{1c}-\x{1f}\x{85}\x{a0}\x{3000}]+$', '', 'g')) AS key
  FROM msgs, LATERAL (SELECT unnest(CAST(json_extract(value, '$.entities') AS VARCHAR[])) AS name) u
  WHERE try(json_type(value)) = 'OBJECT' AND try(json_type(value, '$.entities')) = 'ARRAY'
)
SELECT key, count(*) AS mentions, count(DISTINCT (topic, kafka_partition, kafka_offset)) AS messages
FROM occ
WHERE key IS NOT NULL AND key <> '' AND key NOT IN (SELECT key FROM gaz)
  AND key NOT IN (SELECT key FROM asked WHERE key IS NOT NULL)
GROUP BY key
