-- One lookup row per lower-cased place name: learned beats base, then the
-- highest position.
SELECT lower(name) AS key, lat, lon, country_code, layer
FROM places
WHERE layer IN ('base', 'learned')
QUALIFY row_number() OVER (PARTITION BY lower(name)
                           ORDER BY CASE layer WHEN 'learned' THEN 1 ELSE 0 END DESC, pos DESC) = 1
