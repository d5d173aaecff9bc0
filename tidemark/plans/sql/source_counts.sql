-- Working-set events per source.
WITH {live}
SELECT source, count(*) AS events FROM ws GROUP BY source
