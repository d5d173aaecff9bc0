"""Decoded social-network commits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

POST_PATH_PREFIX = "app.bsky.feed.post"


def scan_post_commits(commits: DataFrame) -> DataFrame:
    """One row per created post with text: repo, commit_seq, received_at,
    op_pos, rkey (after the first ``/`` of the path) and text."""
    ops = commits.select(
        "repo", "commit_seq", "received_at", F.posexplode("ops").alias("op_pos", "op")
    )
    kept = ops.filter(
        (F.col("op.action") == "create")
        & F.col("op.path").startswith(POST_PATH_PREFIX)
        & F.col("op.record.text").isNotNull()
        & (F.col("op.record.text") != "")
    )
    path = F.col("op.path")
    rkey = F.when(path.contains("/"), F.expr("substr(op.path, instr(op.path, '/') + 1)"))
    return kept.select(
        "repo", "commit_seq", "received_at", F.col("op_pos").cast("int"),
        rkey.alias("rkey"), F.col("op.record.text").alias("text"),
    )
