"""Near-duplicate vectors by spherical k-means cells, and exact top-k search."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.graph import smallest_member
from tidemark.session import materialize, table_path

MAX_SAMPLE = 8000
CELLS = 48
BLOCK = 2000
QUERY_BLOCK = 1000


def usable(embedding: Column) -> Column:
    """Whether a vector is there, not empty, and all its components are finite numbers."""
    bad = F.exists(embedding, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce((F.size(embedding) > 0) & ~bad, F.lit(False))


def _sample(vectors: DataFrame, key: str) -> np.ndarray:
    """Up to MAX_SAMPLE vectors of the most common length, first in hash order."""
    rows = vectors.orderBy(F.xxhash64(key), key).select("embedding").limit(MAX_SAMPLE).toPandas()["embedding"]
    if not len(rows):
        return np.zeros((0, 1))
    length = rows.map(len).mode()[0]
    return np.stack([np.asarray(v, np.float64) for v in rows if len(v) == length])


def _unit(x: np.ndarray) -> np.ndarray:
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))


def spherical_centres(sample: np.ndarray, cells: int, rounds: int = 10) -> np.ndarray:
    """Unit centres of a spherical k-means over some vectors."""
    if not len(sample):
        return sample
    x = _unit(sample)
    centres = x[np.random.default_rng(1).choice(len(x), min(cells, len(x)), replace=False)]
    for _ in range(rounds):
        own = (x @ centres.T).argmax(axis=1)
        total = np.zeros_like(centres)
        np.add.at(total, own, x)
        size = np.linalg.norm(total, axis=1, keepdims=True)
        centres = np.where(size > 1e-9, total / np.maximum(size, 1e-9), centres)
    return np.unique(centres, axis=0)


def _forest(near: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For the rows and the columns of a link matrix, one row of their
    connected component (-1 for columns without links)."""
    row, col = np.full(near.shape[0], -1), np.full(near.shape[1], -1)
    for start in range(len(row)):
        fresh = np.array([start])[row[start:start + 1] < 0]
        while len(fresh):
            row[fresh] = start
            reached = np.flatnonzero(near[fresh].any(axis=0) & (col < 0))
            col[reached] = start
            fresh = np.flatnonzero(near[:, reached].any(axis=1) & (row < 0))
    return row, col


def near_vector_groups(vectors: DataFrame, threshold: float = 0.98, cells: int = CELLS, block: int = BLOCK) -> DataFrame:
    """Links vectors of equal label whose cosine reaches ``threshold``.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``.  Every vector
    belongs to the cell of its nearest centre and also visits each cell that
    can hold a vector within the threshold of it: its distance from the plane
    between both centres tells.  So all links of a vector are found in its own
    cell, whatever the centres are.  Equal vectors are compared once.  Large
    cells are cut into blocks that are compared pair by pair.

    Returns vec_id, n_links, component_id (smallest vec_id reachable) and
    kept (vec_id = component_id).  Vectors without a label, and null, empty,
    zero or non-finite ones, link with nothing; nor do vectors of different length.
    """
    good = usable(F.col("embedding")) & F.exists("embedding", lambda x: x != 0) & F.col("label").isNotNull()
    part = good & F.col("vec_id").isNotNull()
    rows = vectors.select("vec_id", "label", "embedding")
    distinct = materialize(
        rows.filter(part).groupBy("label", "embedding")
        .agg(F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("copies"))
    )
    centres = spherical_centres(_sample(distinct, "node"), cells)
    reach = np.sqrt(max(0.0, 1 - threshold**2)) + 1e-6
    gap = np.linalg.norm(centres[:, None] - centres[None], axis=2) if len(centres) else None

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            size = batch["embedding"].map(len)
            for length, same in batch.groupby(size):
                same = same.assign(length=length, cell=0, home=True)
                if length == centres.shape[1]:
                    near = _unit(np.stack(same["embedding"]).astype(np.float64)) @ centres.T
                    own = near.argmax(axis=1)
                    visits = near[np.arange(len(near)), own][:, None] - near <= reach * gap[own]
                    row, cell = np.nonzero(visits)
                    same = same.iloc[row].assign(cell=cell, home=cell == own[row])
                yield same

    key = ["label", "length", "cell"]
    placed = distinct.mapInPandas(assign, distinct.schema.simpleString()[7:-1].replace(":", " ", 4) + ", length int, cell int, home boolean")
    placed = materialize(placed)
    parts = placed.groupBy(*key).agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias("parts"))
    own = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
    every = F.sequence(F.lit(0), F.col("parts") - 1)
    # Row blocks hold home vectors, column blocks all vectors of the cell.
    spread = placed.join(materialize(parts), key).withColumn("_own", own).withColumn(
        "_at", F.explode(F.concat(
            F.when(F.col("home"), F.transform(every, lambda j: F.struct(F.col("_own").alias("i"), j.alias("j"), F.lit(True).alias("row"))))
            .otherwise(F.array().cast("array<struct<i:int,j:int,row:boolean>>")),
            F.transform(every, lambda i: F.struct(i.alias("i"), F.col("_own").alias("j"), F.lit(False).alias("row"))),
        )),
    ).select(*key, "_at.*", "node", "copies", "embedding")

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        a, b = group[group["row"]], group[~group["row"]]
        if not len(a) or not len(b):
            return pd.DataFrame({"node": [], "links": [], "to": []})
        x, y = (_unit(np.stack(g["embedding"]).astype(np.float64)) for g in (a, b))
        ids, other, copies = a["node"].to_numpy(), b["node"].to_numpy(), b["copies"].to_numpy()
        near = (x @ y.T >= threshold) | (ids[:, None] == other)
        row, col = _forest(near)
        links = pd.DataFrame({"node": ids, "links": near @ copies, "to": ids[row]})
        return pd.concat([links, pd.DataFrame({"node": other, "links": 0, "to": ids[col]})[col >= 0]])

    found = materialize(spread.groupBy(*key, "i", "j").applyInPandas(compare, "node long, links long, to long"))
    total = found.groupBy("node").agg((F.sum("links") - 1).alias("n_links"))
    groups = smallest_member(distinct.select("node", F.col("node").alias("first")), found, "node", "to")
    facts = materialize(distinct.join(total, "node").join(groups, "node").select("label", "embedding", "n_links", "component_id"))
    linked = rows.filter(part).join(facts, ["label", "embedding"]).select("vec_id", "n_links", "component_id")
    alone = rows.filter(~part).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.unionAll(alone).withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))


def vector_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate groups of the table of embeddings."""
    return near_vector_groups(spark.read.parquet(table_path(base_dir, "embeddings")))


def _packed(group: list[tuple], width: int) -> dict:
    ids, rows, size = zip(*group)
    return {"ids": list(ids), "data": np.stack(rows).astype("<i8").tobytes(), "width": width, "longest": float(max(size))}


PACK = "ids array<long>, data binary, width int, longest double"


def _pack(rows: DataFrame, block: int) -> DataFrame:
    """Consecutive vectors of equal length put together in blocks of up to ``block``."""

    def per_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: dict[int, list[tuple]] = {}
        for batch in batches:
            for vec, v, size in zip(batch["vec_id"], batch["v"], batch["size"]):
                group = held.setdefault(len(v), [])
                group.append((vec, v, size))
                if len(group) == block:
                    yield pd.DataFrame([_packed(held.pop(len(v)), len(v))])
        for width, group in held.items():
            yield pd.DataFrame([_packed(group, width)])

    return rows.mapInPandas(per_partition, PACK)


def _matrix(data: bytes, width: int) -> np.ndarray:
    return np.frombuffer(data, "<i8").reshape(-1, width)


def _products(q: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Exact inner products: in floating point where all sums fit its
    integers, else in whole numbers."""
    bound = np.sqrt((q.astype(float) ** 2).sum(1).max() * (c.astype(float) ** 2).sum(1).max())
    return (q.astype(float) @ c.T.astype(float)).astype(np.int64) if bound < 2**52 else q @ c.T


def best_in_block(q_ids, q, floor, c_ids, c, axes, k: int, head: int = 8) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Up to ``k`` best candidates per query whose score can reach the query's floor.

    Candidates come longest first.  Products over the first rotated axes plus
    the Cauchy-Schwarz bound of the remaining ones leave out what stays below
    the floor; the floor rises with every slice of candidates."""
    rotated_q, rotated_c = q @ axes, c @ axes
    rest_q, rest_c = (np.sqrt((r[:, head:] ** 2).sum(1)) for r in (rotated_q, rotated_c))
    size_q, size_c = (np.sqrt((r**2).sum(1)) for r in (rotated_q, rotated_c))
    floor = floor.astype(float).copy()
    best_s = np.full((len(q), 0), np.int64(0))
    best_i = np.full((len(q), 0), np.int64(0))
    low = np.iinfo(np.int64).min
    for a in range(0, len(c), 256):
        part = slice(a, a + 256)
        slack = 1e-9 * size_q[:, None] * size_c[part] + 1e-6
        bound = rotated_q[:, :head] @ rotated_c[part, :head].T + rest_q[:, None] * rest_c[part] + slack
        open_ = bound >= floor[:, None]
        rows = np.flatnonzero(open_.any(axis=1))
        if not len(rows):
            if size_q.max(initial=0) * size_c[part].max() < floor.min(initial=np.inf) - 1:
                break
            continue
        cols = np.flatnonzero(open_.any(axis=0))
        score = np.full((len(q), len(cols)), low)
        score[rows] = _products(q[rows], c[part][cols])
        ids = np.broadcast_to(c_ids[part][cols], score.shape)
        score = np.where(ids == q_ids[:, None], low, score)
        best_s, best_i = np.concatenate([best_s, score], 1), np.concatenate([best_i, ids], 1)
        order = np.lexsort((best_i, -np.maximum(best_s, low + 1)), axis=1)[:, :k]
        best_s, best_i = np.take_along_axis(best_s, order, 1), np.take_along_axis(best_i, order, 1)
        if best_s.shape[1] == k:
            last = best_s[:, -1]
            floor = np.where(last > low, np.maximum(floor, last), floor)
    row, col = np.nonzero(best_s > low)
    return q_ids[row], best_i[row, col], best_s[row, col]


def top_products(vectors: DataFrame, is_query: Column, scale: int = 256, k: int = 5,
                 block: int = BLOCK, query_block: int = QUERY_BLOCK) -> DataFrame:
    """For every query row the ``k`` rows with the largest inner product.

    Components count as floor(scale * x), so scores are whole numbers and
    exact.  The longest vectors are compared first, which gives every query a
    score to beat; blocks of vectors, sorted by length, then meet blocks of
    queries only where the product of their lengths reaches that score, and
    rotated partial sums rule out most of the rest.

    Returns query_id, rank (from 1), vec_id, score; ties go to the smaller
    vec_id and a row is never its own result.  Vectors that are null, empty
    or hold null or non-finite components take no part, nor do pairs of
    different length.  Scores must fit a long.
    """
    v = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long"))
    size = F.sqrt(F.aggregate("v", F.lit(0.0), lambda s, x: s + x.cast("double") * x))
    rows = vectors.filter(usable(F.col("embedding")) & F.col("vec_id").isNotNull())
    rows = materialize(rows.select("vec_id", v.alias("v"), is_query.alias("asks")).withColumn("size", size))
    sample = _sample(rows.withColumnRenamed("v", "embedding"), "vec_id")
    axes = np.linalg.svd(sample.T @ sample)[0] if len(sample) else np.eye(1)

    def turn(width: int) -> np.ndarray:
        return axes if len(axes) == width else np.eye(width)

    blocks = _pack(rows.select("vec_id", "v", "size").repartitionByRange(F.desc("size"), "vec_id")
                   .sortWithinPartitions(F.desc("size"), "vec_id"), block)
    blocks = materialize(blocks.withColumn("c", F.monotonically_increasing_id()))
    asked = _pack(rows.filter("asks").select("vec_id", "v", "size").repartition("vec_id"), query_block)
    first = blocks.orderBy(F.desc("longest"), "c").limit(1)  # one block, of a fixed number of rows

    top = [(r["ids"], r["data"], r["width"]) for r in first.collect()]

    def floors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for ids, data, width in zip(batch["ids"], batch["data"], batch["width"]):
                floor = np.full(len(ids), -np.inf)
                if top and top[0][2] == width:
                    q_ids, _, score = best_in_block(np.array(ids), _matrix(data, width), floor, np.array(top[0][0]),
                                                    _matrix(*top[0][1:]), turn(width), k)
                    least = pd.Series(score).groupby(q_ids).agg(["size", "min"])
                    known = least["min"][least["size"] == k]
                    floor = pd.Series(ids).map(known).astype(float).fillna(-np.inf).to_numpy()
                found.append(floor.tolist())
            yield batch.assign(floor=found)

    asked = materialize(asked.mapInPandas(floors, PACK + ", floor array<double>").withColumn("q", F.monotonically_increasing_id()))
    ask = asked.select("q", F.col("width").alias("_w"), F.col("longest").alias("_l"), F.array_min("floor").alias("_f"))
    # Only numbers of blocks meet here, not rows; every later join is on a pair of blocks.
    pairs = materialize(blocks.select("c", "width", "longest").join(
        ask, (F.col("width") == F.col("_w")) & (F.col("longest") * F.col("_l") * (1 + 1e-9) + 1 >= F.col("_f"))).select("c", "q"))
    work = pairs.join(blocks.select("c", "width", F.col("ids").alias("c_ids"), F.col("data").alias("c_data")), "c").join(
        asked.select("q", "ids", "data", "floor"), "q").repartition("c", "q")

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for r in batch.itertuples():
                found = best_in_block(np.array(r.ids), _matrix(r.data, r.width), np.array(r.floor), np.array(r.c_ids),
                                      _matrix(r.c_data, r.width), turn(r.width), k)
                yield pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), found)))

    found = work.mapInPandas(search, "query_id long, vec_id long, score long")
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", place).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def vector_search(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    return top_products(spark.read.parquet(table_path(base_dir, "embeddings")), F.col("vec_id") % 50 == 0)
