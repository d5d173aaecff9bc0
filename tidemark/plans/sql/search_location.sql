-- Working-set events whose place name or country code contains "velna".
WITH {live}
SELECT event_id FROM ws
WHERE coalesce(contains(lower(location_name), 'velna'), false)
   OR coalesce(contains(lower(country_code), 'velna'), false)
