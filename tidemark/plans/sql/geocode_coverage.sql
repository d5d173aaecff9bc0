-- Gazetteer keys by winning layer and entity lookups by the layer that answers them.
WITH gaz AS (
  SELECT lower(name) AS key, layer FROM places WHERE layer IN ('base', 'learned')
  QUALIFY row_number() OVER (PARTITION BY lower(name)
                             ORDER BY CASE layer WHEN 'learned' THEN 1 ELSE 0 END DESC, pos DESC) = 1
),
msgs AS (
  SELECT DISTINCT ON (topic, kafka_partition, kafka_offset) * FROM enriched_messages
),
occ AS (
  SELECT lower(regexp_replace(CAST(u.name AS VARCHAR), '^[\s\x{1c}-\x{1f}\x{85}\x{a0}\x{3000}]+|[\s\x{1c}-\x{1f}\x{85}\x{a0}\x{3000}]+$', '', 'g')) AS k
  FROM msgs, LATERAL (SELECT unnest(CAST(json_extract(value, '$.entities') AS VARCHAR[])) AS name) u
  WHERE try(json_type(value)) = 'OBJECT' AND try(json_type(value, '$.entities')) = 'ARRAY'
)
SELECT (SELECT count(*) FROM gaz) AS gazetteer_size,
       (SELECT count(*) FROM gaz WHERE layer = 'base') AS base_keys,
       (SELECT count(*) FROM gaz WHERE layer = 'learned') AS learned_keys,
       count(*) AS lookups,
       count(*) FILTER (WHERE g.layer = 'base') AS by_base,
       count(*) FILTER (WHERE g.layer = 'learned') AS by_learned,
       count(*) FILTER (WHERE g.layer IS NULL) AS missed
FROM occ LEFT JOIN gaz g ON g.key = occ.k AND occ.k <> ''
