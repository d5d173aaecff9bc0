-- The export archive URL each manifest poll announces, once per URL.
WITH lines AS (
  SELECT polled_at, l.line, l.pos
  FROM export_manifests,
       LATERAL (SELECT unnest(regexp_split_to_array(trim(body, E' \t\n\r\x0B\x0C'), '\r\n|[\n\r\x0B\x0C\x1C\x1D\x1E\x{85}\x{2028}\x{2029}]')) AS line,
                       generate_subscripts(regexp_split_to_array(trim(body, E' \t\n\r\x0B\x0C'), '\r\n|[\n\r\x0B\x0C\x1C\x1D\x1E\x{85}\x{2028}\x{2029}]'), 1) AS pos) l
),
tokens AS (
  SELECT polled_at, pos,
         list_filter(regexp_split_to_array(line, '[\s\x1C-\x1F]+'), lambda t: t <> '') AS toks
  FROM lines
),
picked AS (
  SELECT polled_at, toks[3] AS url
  FROM tokens
  WHERE len(toks) >= 3 AND contains(lower(toks[3]), '.export.')
  QUALIFY row_number() OVER (PARTITION BY polled_at ORDER BY pos) = 1
)
SELECT url, min(polled_at) AS first_polled_at, count(*) AS polls FROM picked GROUP BY url
