"""Near-duplicate texts by 64-bit fingerprints and deletion-variant lookup."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.graph import smallest_member
from tidemark.session import materialize, table_path

BITS = 64
BLOCK = 2000
CHUNK_ROWS = 400_000


def shingle_hashes(text: str | None, shingle: int, seed: int = 42) -> np.ndarray:
    """XXH64 of every ``shingle`` neighbouring words, joined by one space.
    Words are split at ASCII white space and A-Z lower-cased.  Fewer words are
    one shingle; no words give none."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    width = min(shingle, len(words))
    spans = zip(starts[:len(words) - width + 1].tolist(), ends[width - 1:].tolist())
    digest = xxhash.xxh64_intdigest
    return np.fromiter((digest(joined[a:b], seed) for a, b in spans), "<u8", len(words) - width + 1)


def fingerprint(text: str | None, shingle: int = 4, seed: int = 42) -> int:
    """The SimHash of a text: a bit is set if it is set in over half of the
    shingle hashes; a text without words has 0."""
    hashes = shingle_hashes(text, shingle, seed)
    counts = np.zeros(BITS, np.int64)
    for i in range(0, len(hashes), 1 << 14):
        block = hashes[i:i + (1 << 14)].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 4, seed: int = 42) -> DataFrame:
    """(``doc_id``, ``fp``) for every row; ``fp`` holds the 64 bits as a long."""

    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.fromiter((fingerprint(t.as_py(), shingle, seed) for t in batch.column(1)), np.uint64, len(batch))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], ["doc_id", "fp"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(per_batch, "doc_id long, fp long")


def _variants(fps: DataFrame, max_bits: int) -> DataFrame:
    """One key per fingerprint and bit position: the position and its segment
    without that bit.  With ``max_bits`` // 2 + 1 segments, two fingerprints
    within ``max_bits`` differ by at most one bit in some segment, so they
    share the key of that bit."""
    parts = max_bits // 2 + 1
    cuts = [BITS * i // parts for i in range(parts + 1)]
    spans = [(low, high) for low, high in zip(cuts, cuts[1:]) for _ in range(low, high)]
    masks = [((1 << (high - low)) - 1) & ~(1 << (bit - low)) for bit, (low, high) in enumerate(spans)]
    shift = F.get(F.lit([low for low, _ in spans]), F.col("bit"))
    mask = F.get(F.lit(masks).cast("array<bigint>"), F.col("bit"))
    every = fps.select("fp", F.explode(F.sequence(F.lit(0), F.lit(BITS - 1))).alias("bit"))
    rest = F.call_function("shiftrightunsigned", F.col("fp"), shift).bitwiseAND(mask)
    return every.select("fp", F.shiftleft(F.col("bit").cast("long"), 57).bitwiseOR(rest).alias("key"))


def _joined(fps: np.ndarray, group: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """A spanning forest of the links inside each run of equal ``group``:
    rows at distance 1, 2, ... in the run are compared until no run is that long."""
    values, at = np.unique(fps, return_inverse=True)
    root = np.arange(len(values))
    left, step = np.arange(len(fps) - 1), 1
    while True:
        left = left[left + step < len(fps)]
        left = left[group[left] == group[left + step]]
        if not len(left):
            break
        a, b = at[left], at[left + step]
        a, b = a[apart := root[a] != root[b]], b[apart]
        near = np.bitwise_count(values[a] ^ values[b]) <= max_bits
        a, b = a[near], b[near]
        while len(a):
            high, low = np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
            np.minimum.at(root, high, low)
            while not np.array_equal(up := root[root], root):
                root = up
            a, b = a[apart := root[a] != root[b]], b[apart]
        step += 1
    moved = np.flatnonzero(root != np.arange(len(root)))
    return values[moved], values[root[moved]]


def near_fingerprints(distinct: DataFrame, max_bits: int, block: int = BLOCK) -> DataFrame:
    """Links (``a``, ``b``) between distinct fingerprints that connect exactly
    those connected by steps of at most ``max_bits`` bits.

    Fingerprints meet in buckets of equal one-wildcard segments, and each
    bucket returns a spanning forest of its links, never all pairs.  A bucket
    of more than ``block`` members is cut into blocks and every pair of
    blocks is a group of its own, so that large buckets spread over tasks.
    """
    keyed = _variants(distinct, max_bits)
    large = materialize(
        keyed.groupBy("key").count().filter(F.col("count") > block)
        .select("key", F.ceil(F.col("count") / block).cast("int").alias("parts"))
    )
    parts = F.coalesce("parts", F.lit(1))
    own = F.pmod(F.xxhash64("fp"), parts).cast("int")
    cells = keyed.join(large, "key", "left").select(
        "fp", "key", own.alias("own"), F.explode(F.sequence(F.lit(0), parts - 1)).alias("other")
    ).select("fp", F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other")).alias("cell"))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        rows = 0

        def linked(table: np.ndarray) -> pa.RecordBatch:
            a, b = _joined(table[0].view(np.uint64), table[1], max_bits)
            return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

        for batch in batches:
            held.append(np.stack([batch.column(0).to_numpy(), batch.column(1).to_numpy()]))
            rows += len(batch)
            if rows >= CHUNK_ROWS:
                table = np.concatenate(held, axis=1)
                cut = int(np.searchsorted(table[1], table[1, -1]))
                held, rows = [table[:, cut:]], table.shape[1] - cut
                if cut:
                    yield linked(table[:, :cut])
        if rows:
            yield linked(np.concatenate(held, axis=1))

    return cells.repartition("cell").sortWithinPartitions("cell").mapInArrow(link, "a long, b long")


def simhash_groups(docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """Groups texts whose fingerprints are linked by steps of at most
    ``max_bits`` differing bits.

    ``docs`` has ``doc_id`` and ``text``.  Returns one row per row with
    doc_id, fingerprint (16 hex digits) and component_id, the smallest doc_id
    of its group.  Null and blank texts have fingerprint zero and are linked
    like any other.  Equal fingerprints are compared once, however many texts
    share them.
    """
    marks = materialize(fingerprints(docs, shingle))
    distinct = materialize(marks.groupBy("fp").agg(F.min("doc_id").alias("first")))
    links = near_fingerprints(distinct.select("fp"), max_bits)
    group = smallest_member(distinct.withColumnRenamed("fp", "node"), links, "a", "b").withColumnRenamed("node", "fp")
    return marks.join(group, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


def text_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document of the table."""
    return simhash_groups(spark.read.parquet(table_path(base_dir, "documents")))
