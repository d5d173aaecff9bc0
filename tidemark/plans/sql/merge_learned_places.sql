-- The learned place overlay after adding every resolved lookup.
WITH learned AS (
  SELECT lower(regexp_replace(name, '^[\s\x{1c}-\x{1f}\x{85}\x{a0}\x{3000}]+|[\s\x{1c}-\x{1f}\x{85}\x{a0}\x{3000}]+$', '', 'g')) AS key, lat, lon FROM places WHERE layer = 'learned'
  QUALIFY row_number() OVER (PARTITION BY lower(regexp_replace(name, '^[\s\x{1c}-\x{1f}\x{85}\x{a0}\x{3000}]+|[\s\x{1c}-\x{1f}\x{85}\x{a0}\x{3000}]+$', '', 'g')) ORDER BY pos DESC) = 1
),
cands AS (
  SELECT key, 0 AS src, CAST(NULL AS TIMESTAMPTZ) AS "at", lat, lon FROM learned
  UNION ALL
  SELECT lower(regexp_replace(name, '^[\s\x{1c}-\x{1f}\x{85}\x{a0}\x{3000}]+|[\s\x{1c}-\x{1f}\x{85}\x{a0}\x{3000}]+$', '', 'g')), 1, looked_up_at, lat, lon FROM place_lookups
  WHERE lat IS NOT NULL AND lon IS NOT NULL
)
SELECT key, lat, lon, CAST(NULL AS VARCHAR) AS country_code FROM cands
QUALIFY row_number() OVER (PARTITION BY key ORDER BY src DESC, "at" DESC NULLS LAST, lat DESC, lon DESC) = 1
