-- Located live events plus located stored history, one per event id.
WITH {live}
SELECT event_id, origin, source, event_type, severity, "timestamp", lat, lon, location_name, country_code
FROM ws
