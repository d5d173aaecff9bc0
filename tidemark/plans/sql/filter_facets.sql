-- Working-set events of type conflict or terrorism from gdelt or rss.
WITH {live}
SELECT event_id FROM ws
WHERE coalesce(event_type, 'other') IN ('conflict', 'terrorism') AND source IN ('gdelt', 'rss')
