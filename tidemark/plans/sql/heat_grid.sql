-- Working-set rows and severity weight per one-degree cell.
WITH {live}
SELECT CAST(floor(lat / 1.0) AS BIGINT) AS cell_lat, CAST(floor(lon / 1.0) AS BIGINT) AS cell_lon,
       count(*) AS events, CAST(sum(greatest(coalesce(severity, 5), 3)) AS BIGINT) AS weight
FROM ws GROUP BY 1, 2
