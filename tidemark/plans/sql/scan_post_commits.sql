-- Created post ops with text, one row per op.
WITH ops AS (
  SELECT repo, commit_seq, received_at, u.op, u.op_pos
  FROM post_commits,
       LATERAL (SELECT unnest(ops) AS op, generate_subscripts(ops, 1) - 1 AS op_pos) u
)
SELECT repo, commit_seq, received_at, CAST(op_pos AS INTEGER) AS op_pos,
       CASE WHEN contains(op.path, '/') THEN substr(op.path, strpos(op.path, '/') + 1) END AS rkey,
       op.record.text AS text
FROM ops
WHERE op.action = 'create' AND starts_with(op.path, 'app.bsky.feed.post')
  AND op.record.text IS NOT NULL AND op.record.text <> ''
