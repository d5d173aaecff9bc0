-- Every place lookup name resolved through the gazetteer by its stripped,
-- lower-cased key.
WITH gaz AS (
  SELECT lower(name) AS key, lat, lon, country_code FROM places
  WHERE layer IN ('base', 'learned')
  QUALIFY row_number() OVER (PARTITION BY lower(name)
                             ORDER BY CASE layer WHEN 'learned' THEN 1 ELSE 0 END DESC, pos DESC) = 1
)
SELECT l.name, l.looked_up_at, g.lat, g.lon, g.country_code
FROM place_lookups l LEFT JOIN gaz g
  ON g.key = lower(regexp_replace(l.name, '^[\s\x{1c}-\x{1f}\x{85}\x{a0}\x{3000}]+|[\s\x{1c}-\x{1f}\x{85}\x{a0}\x{3000}]+$', '', 'g'))
 AND lower(regexp_replace(l.name, '^[\s\x{1c}-\x{1f}\x{85}\x{a0}\x{3000}]+|[\s\x{1c}-\x{1f}\x{85}\x{a0}\x{3000}]+$', '', 'g')) <> ''
