"""Short codes for vectors: product quantization by a dual-tree Lloyd iteration.

Vectors are cut into equal parts, and every part position has a codebook of a
few entries.  One tree is built over the parts of a block of vectors and one
over the entries; pairs of nodes are compared from the roots down, so that
whole nodes of vectors go to an entry with the sums they carry.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.whole import alike, whole_numbers
from tidemark.session import materialize, spread, table_path

SCALE = 4096
PARTS = 8
ENTRIES = 16
ROUNDS = 6
BLOCK = 4096
LEAF = 32


def _levels(rows: int, leaf: int) -> int:
    """Splits from the root to leaves that hold at least ``leaf`` rows."""
    return max(0, (rows // leaf).bit_length() - 1)


def _starts(rows: int, level: int) -> np.ndarray:
    """Where the nodes of a level begin, and the end of the last one."""
    return np.arange(2**level + 1) * rows // 2**level


@dataclass
class Tree:
    """A balanced tree over integer points.

    ``points`` are in tree order, so a node is a slice of them; ``order`` gives
    their original places.  ``low``, ``high`` and ``total`` hold the bounding
    box and the sum of every node, root first, level by level."""

    points: np.ndarray
    order: np.ndarray
    low: np.ndarray
    high: np.ndarray
    total: np.ndarray
    levels: int

    @classmethod
    def build(cls, points: np.ndarray, leaf: int) -> Tree:
        """Halves every node at the median of its widest dimension."""
        order, levels = np.arange(len(points)), _levels(len(points), leaf)
        for level in range(levels):
            at, below = _starts(len(points), level), _starts(len(points), level + 1)
            for node in range(2**level):
                own = order[at[node]:at[node + 1]]
                rows = points[own]
                side = rows[:, np.ptp(rows, axis=0).argmax()]
                order[at[node]:at[node + 1]] = own[np.argpartition(side, below[2 * node + 1] - at[node])]
        points = points[order]
        nodes = [np.concatenate([f.reduceat(points, _starts(len(points), level)[:-1], axis=0) for level in range(levels + 1)])
                 for f in (np.minimum, np.maximum, np.add)]
        return cls(points, order, *nodes, levels)


def nearest(tree: Tree, entries: np.ndarray, codes: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Gives every point of the tree to its nearest entry, ties to the first.

    Returns the sums and the counts of the points of each entry; ``codes``, if
    given, receives the entry of every point in its original place.  A pair of
    nodes is left out when even their nearest corners are further apart than
    another entry can be from any point of the node.  A node with one entry
    left is settled as a whole; the points of the leaves that stay uncertain
    are compared one by one.  All distances are whole numbers."""
    # An entry equal to an earlier one never wins.
    distinct = np.sort(np.unique(entries, axis=0, return_index=True)[1])
    other = Tree.build(entries[distinct], 1)
    named = distinct[other.order]
    sums, counts = np.zeros_like(entries), np.zeros(len(entries), np.int64)
    node, against = np.zeros(1, np.int64), np.zeros(1, np.int64)
    for step in range(max(tree.levels, other.levels) + 1):
        level, level_other = min(step, tree.levels), min(step, other.levels)
        first, first_other = 2**level - 1, 2**level_other - 1
        low, high = tree.low[first + node], tree.high[first + node]
        low_other, high_other = other.low[first_other + against], other.high[first_other + against]
        near = (np.maximum(0, np.maximum(low_other - high, low - high_other)) ** 2).sum(1)
        far = (np.maximum(high_other - low, high - low_other) ** 2).sum(1)
        groups = np.flatnonzero(np.diff(node, prepend=-1))
        sizes = np.diff(groups, append=len(node))
        keep = near <= np.repeat(np.minimum.reduceat(far, groups), sizes)
        left = np.repeat(np.add.reduceat(keep.astype(np.int64), groups), sizes)
        at, at_other = _starts(len(tree.points), level), _starts(len(named), level_other)
        alone = keep & (left == 1) & (np.diff(at_other)[against] == 1)
        for n, e in zip(node[alone], named[at_other[against[alone]]]):
            sums[e] += tree.total[first + n]
            counts[e] += at[n + 1] - at[n]
            if codes is not None:
                codes[tree.order[at[n]:at[n + 1]]] = e
        node, against = node[keep & ~alone], against[keep & ~alone]
        if not len(node):
            return sums, counts
        # Both nodes of a pair are halved, unless they are leaves.
        if level < tree.levels:
            node, against = np.concatenate([2 * node, 2 * node + 1]), np.tile(against, 2)
        if level_other < other.levels:
            node, against = np.tile(node, 2), np.concatenate([2 * against, 2 * against + 1])
        rank = np.argsort(node, kind="stable")
        node, against = node[rank], against[rank]
    # Uncertain leaves: each of their points against each entry still open.
    width = np.diff(at)[node]
    point = np.repeat(at[node] - np.cumsum(width) + width, width) + np.arange(width.sum())
    begin, end = (np.repeat(at_other[against + i], width) for i in (0, 1))
    best = np.full(len(tree.points), np.iinfo(np.int64).max)
    for offset in range(int((end - begin).max())):
        has = begin + offset < end
        p, e = point[has], begin[has] + offset
        away = ((tree.points[p] - other.points[e]) ** 2).sum(1)
        np.minimum.at(best, p, away * len(entries) + named[e])
    open_ = np.unique(point)
    chosen = best[open_] % len(entries)
    np.add.at(sums, chosen, tree.points[open_])
    counts += np.bincount(chosen, minlength=len(entries))
    if codes is not None:
        codes[tree.order[open_]] = chosen
    return sums, counts


TREES = "points binary, place binary, low binary, high binary, total binary"


def _cut(x: np.ndarray, parts: int) -> np.ndarray:
    """Equal parts of every vector, by part; the last is filled up with zeros."""
    x = np.pad(x, ((0, 0), (0, -x.shape[1] % parts)))
    return x.reshape(len(x), parts, -1).transpose(1, 0, 2)


def grow_trees(rows: DataFrame, length: int, scale: int, parts: int, block: int = BLOCK, leaf: int = LEAF) -> DataFrame:
    """Blocks of up to ``block`` vectors with one tree per part position.

    They are written once and read by every round.  A row has the ids and
    labels of its vectors and the arrays of its trees."""
    # Squared distances, times the number of entries, must fit 64 bits.
    limit = int((2**56 / length) ** 0.5) // 2

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def packed(table: pa.Table) -> pa.RecordBatch:
            x = whole_numbers(table["embedding"].combine_chunks(), length, scale, limit)
            trees = [Tree.build(part, leaf) for part in _cut(x, parts)]
            arrays = [np.stack([getattr(t, f) for t in trees]).tobytes() for f in ("points", "order", "low", "high", "total")]
            ends = pa.array([0, len(table)], pa.int32())
            lists = [pa.ListArray.from_arrays(ends, table[c].combine_chunks()) for c in ("vec_id", "label")]
            return pa.RecordBatch.from_arrays([*lists, *[pa.array([a], pa.binary()) for a in arrays]], names=names)

        for batch in batches:
            held.append(batch)
            size += len(batch)
            while size >= block:
                table = pa.Table.from_batches(held)
                yield packed(table.slice(0, block))
                held, size = table.slice(block).to_batches(), size - block
        if size:
            yield packed(pa.Table.from_batches(held))

    names = ["ids", "labels", "points", "place", "low", "high", "total"]
    kinds = [rows.schema[c].dataType.simpleString() for c in ("vec_id", "label")]
    return materialize(rows.select("vec_id", "label", "embedding").mapInArrow(
        build, f"ids array<{kinds[0]}>, labels array<{kinds[1]}>, {TREES}"))


def _trees(row: dict, parts: int, leaf: int) -> list[Tree]:
    rows = len(row["place"]) // 8 // parts
    arrays = [np.frombuffer(row[f], np.int64).reshape((parts, -1) if f == "place" else (parts, rows if f == "points" else 2 ** (_levels(rows, leaf) + 1) - 1, -1))
              for f in ("points", "place", "low", "high", "total")]
    return [Tree(*[a[p] for a in arrays], _levels(rows, leaf)) for p in range(parts)]


def lloyd_round(blocks: DataFrame, books: np.ndarray, leaf: int = LEAF) -> np.ndarray:
    """The codebooks after one round: every entry becomes the floor of its
    points' mean; an entry without points stays.  Tasks send one sum per
    number of the codebooks, whatever they hold."""
    parts, entries, width = books.shape

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((parts, entries, width + 1), np.int64)
        for batch in batches:
            for row in batch.to_pylist():
                for p, tree in enumerate(_trees(row, parts, leaf)):
                    total, count = nearest(tree, books[p])
                    sums[p] += np.column_stack([total, count])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(sums.size)), pa.array(sums.ravel())], names=["at", "total"])

    found = blocks.select("points", "place", "low", "high", "total").mapInArrow(tally, "at long, total long")
    new = np.zeros((parts, entries, width + 1), object)
    for r in found.groupBy("at").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect():
        new.flat[r["at"]] = int(r["total"])
    used = new[..., -1:] > 0
    return np.where(used, new[..., :-1] // np.where(used, new[..., -1:], 1), books).astype(np.int64)


def train_codebooks(blocks: DataFrame, first: np.ndarray, rounds: int = ROUNDS, leaf: int = LEAF) -> np.ndarray:
    """Codebooks (part, entry, component) after some rounds from the first ones."""
    for _ in range(rounds):
        first = lloyd_round(blocks, first, leaf)
    return first


def encode_blocks(blocks: DataFrame, books: np.ndarray, leaf: int = LEAF) -> DataFrame:
    """vec_id, label, code (two hex digits per part) and error (squared
    distance to the coded vector) of every vector of the blocks."""
    parts = len(books)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, row in enumerate(batch.select(["points", "place", "low", "high", "total"]).to_pylist()):
                trees = _trees(row, parts, leaf)
                codes = np.zeros((len(trees[0].points), parts), np.uint8)
                error = np.zeros(len(codes), np.int64)
                for p, tree in enumerate(trees):
                    own = np.zeros(len(codes), np.int64)
                    nearest(tree, books[p], own)
                    codes[:, p] = own
                    error[tree.order] += ((tree.points - books[p][own[tree.order]]) ** 2).sum(1)
                text = codes.tobytes().hex()
                yield pa.RecordBatch.from_arrays([
                    batch["ids"][i].values, batch["labels"][i].values,
                    pa.array([text[a:a + 2 * parts] for a in range(0, len(text), 2 * parts)]), pa.array(error),
                ], names=["vec_id", "label", "code", "error"])

    kinds = [blocks.schema[c].dataType.elementType.simpleString() for c in ("ids", "labels")]
    return blocks.mapInArrow(encode, f"vec_id {kinds[0]}, label {kinds[1]}, code string, error long")


def compress_vectors(vectors: DataFrame, scale: int = SCALE, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS,
                     block: int = BLOCK, leaf: int = LEAF) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, and the codebooks to decode them with.

    Components count as floor(scale * x).  The codebooks start from the
    vectors with the smallest ids, equal ids by their components.  Equal
    vectors have equal codes, and the result does not depend on how the table
    is split.  Rows left out are those of ``whole.alike``; an empty table gives
    no rows and empty codebooks.  Only ``vec_id``, ``label`` and ``embedding``
    are read.  A length that is no multiple of ``parts`` is filled up with
    zeros.  ``entries`` may be up to 256."""
    rows, length = alike(vectors)
    if not length:
        return rows.select("vec_id", "label", F.lit("").alias("code"), F.lit(0).cast("long").alias("error")), np.zeros((parts, 0, 0), np.int64)
    blocks = grow_trees(spread(rows), length, scale, parts, block, leaf)
    first = rows.select("vec_id", "embedding").orderBy(F.col("vec_id").asc_nulls_last(), "embedding").limit(entries).toArrow()
    start = whole_numbers(first["embedding"].combine_chunks(), length, scale, 2**62 // scale)
    books = train_codebooks(blocks, np.ascontiguousarray(_cut(start, parts)), rounds, leaf)
    return encode_blocks(blocks, books, leaf), books


def vector_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The code and error of every embedding, its label's error and a digest of the codebooks."""
    found, books = compress_vectors(spark.read.parquet(table_path(base_dir, "embeddings")))
    found = materialize(found)
    per_label = found.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return found.join(per_label, F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
