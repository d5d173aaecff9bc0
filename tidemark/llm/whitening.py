"""Whitening of vectors from the exact characteristic polynomial of their scatter.

Vectors count as whole numbers, so their scatter matrix is exact.  Its
characteristic polynomial is computed modulo many primes, one task each, and
put together by the Chinese remainder theorem.  All its roots are real, so
signs of shifted coefficients count the roots above a number exactly; halving
gives each eigenvalue to as many digits as wanted, and inverse iteration in
decimal arithmetic gives its component.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal, localcontext
from itertools import accumulate
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.whole import alike, whole_numbers
from tidemark.session import scratch_dir, spread, table_path

SCALE = 64
COMPONENTS = 16
ROOT_BITS = 80
DIGITS = 60
LIMIT = 2**40


def primes_below(top: int, count: int) -> list[int]:
    """The greatest ``count`` odd primes below ``top``, by a sieve over a stretch of numbers."""
    small = np.ones(int(top**0.5) + 2, bool)
    small[:2] = False
    for i in range(2, int(len(small) ** 0.5) + 1):
        if small[i]:
            small[i * i::i] = False
    found: list[int] = []
    while len(found) < count and top > 3:
        begin = max(3, top - (1 << 16))
        stretch = np.ones(top - begin, bool)
        for p in np.flatnonzero(small):
            stretch[max(-begin % p, p * p - begin)::p] = False
        stretch[begin % 2::2] = False
        found += (begin + np.flatnonzero(stretch)[::-1]).tolist()
        top = begin
    return found[:count]


def characteristic_mod(matrix: np.ndarray, p: int) -> np.ndarray:
    """Coefficients of det(x I - matrix) modulo a prime below 2 ** 31, highest
    power first, through the matrix's Hessenberg form."""
    h, n = matrix.copy(), len(matrix)
    for k in range(1, n - 1):
        pivots = np.flatnonzero(h[k:, k - 1])
        if not len(pivots):
            continue
        swap = k + pivots[0]
        h[[k, swap]] = h[[swap, k]]
        h[:, [k, swap]] = h[:, [swap, k]]
        m = h[k + 1:, k - 1] * pow(int(h[k, k - 1]), -1, p) % p
        # Subtracting m times row k below it, and adding the columns back, keeps the polynomial.
        h[k + 1:] = (h[k + 1:] - m[:, None] * h[k] % p) % p
        h[:, k] = (h[:, k] + (h[:, k + 1:] * m % p).sum(1)) % p
    # polys[k] belongs to the leading k x k block.
    polys = np.zeros((n + 1, n + 1), np.int64)
    polys[0, n] = 1
    for k in range(1, n + 1):
        polys[k, :-1] = polys[k - 1, 1:]
        polys[k] -= h[k - 1, k - 1] * polys[k - 1] % p
        below = 1
        for i in range(k - 1, 0, -1):
            below = below * int(h[i, i - 1]) % p
            polys[k] -= int(h[i - 1, k - 1]) * below % p * polys[i - 1] % p
        polys[k] %= p
    return polys[n]


def characteristic_polynomial(spark: SparkSession, matrix: list[list[int]]) -> list[int]:
    """The exact characteristic polynomial of a positive semidefinite matrix
    of whole numbers, highest power first.  Every task reduces the matrix
    modulo primes of its own; the matrix has the vectors' length squared
    entries, however many rows the table has."""
    n = len(matrix)
    trace = sum(matrix[i][i] for i in range(n))
    # A coefficient is a sum of products of k eigenvalues, at most this much.
    bound = max(comb(n, k) * (trace // n + 1) ** k for k in range(n + 1))
    primes = primes_below(2**31, 2 * bound.bit_length() // 61 + 2)

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for p in batch.column(0).to_pylist():
                rest = characteristic_mod(np.array([[x % p for x in row] for row in matrix], np.int64), p)
                yield pa.RecordBatch.from_arrays([pa.array([p]), pa.array([rest.tolist()])], names=["p", "rest"])

    tasks = min(len(primes), spark.sparkContext.defaultParallelism)
    table = spark.createDataFrame([(p,) for p in primes], "p long").repartition(tasks)
    value, modulus = [0] * (n + 1), 1
    for r in table.mapInArrow(reduce, "p long, rest array<long>").collect():
        p = r["p"]
        back = pow(modulus, -1, p)
        value = [v + modulus * ((c - v) * back % p) for v, c in zip(value, r["rest"])]
        modulus *= p
    return [v - modulus if 2 * v > modulus else v for v in value]


def roots_above(poly: list[int], t: int) -> int:
    """How many roots of a polynomial exceed t > 0, repeated ones counted as often.

    With x = t (y + 1) these are the positive roots in y.  If all roots are
    real there are as many as changes of sign among the coefficients."""
    scale, shifted = 1, []
    for c in reversed(poly):  # lowest power first
        shifted.append(c * scale)
        scale *= t
    shifted.reverse()
    for end in range(len(shifted), 1, -1):
        shifted[:end] = accumulate(shifted[:end])
    signs = [c > 0 for c in shifted if c]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def largest_roots(poly: list[int], trace: int, count: int, bits: int = ROOT_BITS) -> list[Decimal]:
    """The ``count`` greatest positive roots, falling, each to ``bits`` binary
    digits.  Roots that agree to that many digits come out equal."""
    shift = bits
    # Roots times 2 ** shift, so that whole numbers can separate them.
    fine = [c << shift * k for k, c in enumerate(poly)]
    top = (trace + 1) << shift
    cuts = {0: len(poly) - 1 - next(i for i, c in enumerate(reversed(poly)) if c), top: 0}
    found: list[Decimal] = []
    for k in range(1, min(count, cuts[0]) + 1):
        low = max(t for t, above in cuts.items() if above >= k)
        high = min(t for t, above in cuts.items() if above < k)
        while high - low > 1 + (high >> bits):
            middle = (low + high) // 2
            cuts[middle] = roots_above(fine, middle)
            low, high = (middle, high) if cuts[middle] >= k else (low, middle)
        with localcontext(prec=DIGITS):
            found.append(Decimal(low + high) / 2 / (1 << shift))
    return found


def null_vector(matrix: np.ndarray, root: Decimal, found: list[np.ndarray], turns: int = 3) -> np.ndarray:
    """The unit vector that ``matrix - root I`` takes to nothing, by inverse
    iteration; at right angles to those found before, which matters where
    roots repeat.  Entries are decimal numbers."""
    with localcontext(prec=DIGITS):
        n = len(matrix)
        tiny = root.scaleb(-DIGITS // 2)
        v = np.array([Decimal(1 + 7919 * (i + 1) * (len(found) + 1) % 101) for i in range(n)], object)
        a = matrix - np.diag([root] * n)
        upper, steps = a.copy(), []
        for k in range(n):
            swap = k + int(np.abs(upper[k:, k]).argmax())
            upper[[k, swap]] = upper[[swap, k]]
            upper[k, k] = upper[k, k] or tiny
            m = upper[k + 1:, k] / upper[k, k]
            upper[k + 1:, k:] -= m[:, None] * upper[k, k:]
            steps.append((swap, m))
        for _ in range(turns):
            for k, (swap, m) in enumerate(steps):
                v[[k, swap]] = v[[swap, k]]
                v[k + 1:] -= m * v[k]
            for k in range(n - 1, -1, -1):
                v[k] = (v[k] - (upper[k, k + 1:] * v[k + 1:]).sum()) / upper[k, k]
            for _ in range(2):
                v = v / np.abs(v).max()
                for other in found:
                    v = v - other * (v * other).sum()
            v = v / (v * v).sum().sqrt()
        return v


@dataclass
class Whitener:
    """What the fit list gives: the number of vectors ``n``, their sums per
    dimension, the eigenvalues of their covariance and its unit components."""

    n: int
    sums: list[int]
    values: np.ndarray
    components: np.ndarray
    explained: np.ndarray

    def centred(self, x: np.ndarray) -> np.ndarray:
        """x - mean.  The whole part is taken off before dividing."""
        base = np.array([s // self.n for s in self.sums], np.int64)
        return (x - base) - np.array([s % self.n / self.n for s in self.sums])

    def whiten(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) @ self.components.T / np.sqrt(self.values)

    def deviation(self, x: np.ndarray) -> list[int]:
        """Exact sum over dimensions of (n x - sum) ** 2."""
        base = np.array([s // self.n for s in self.sums], np.int64)
        rest = np.array([s % self.n for s in self.sums], object)
        y = x - base
        # sum (n y - r)^2 = n^2 sum y^2 - 2 n sum y r + sum r^2, with r < n.
        square, cross = (y * y).sum(1).astype(object), (y * rest).sum(1)
        return (self.n**2 * square - 2 * self.n * cross + int((rest * rest).sum())).tolist()


def _scatter(fit: DataFrame, length: int, base: list[int]) -> tuple[list[int], list[list[int]]]:
    """Exact sums of x - base and of its products over all vectors.  Tasks
    send one number per entry, whatever they read."""
    upper = np.triu_indices(length)
    start = np.array(base, np.int64)

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(length + len(upper[0]), object)
        for batch in batches:
            x = batch.column("x").flatten().to_numpy(zero_copy_only=False).reshape(-1, length) - start
            # Floating point is exact below 2 ** 53; otherwise whole numbers of any size.
            small = not x.size or int(np.abs(x).max()) ** 2 * len(x) < 2**53
            y = x.astype(float if small else object)
            total += np.concatenate([x.astype(object).sum(0), (y.T @ y)[upper].astype(np.int64 if small else object)])
        yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int64()), pa.array([str(t) for t in total])], names=["at", "total"])

    rows = fit.select("x").mapInArrow(tally, "at long, total string").groupBy("at").agg(
        F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect()
    found = {r["at"]: int(r["total"]) for r in rows}
    products = np.zeros((length, length), object)
    for k, (i, j) in enumerate(zip(*upper)):
        products[i, j] = products[j, i] = found[length + k]
    return [found[i] for i in range(length)], products.tolist()


def fit_whitener(fit: DataFrame, length: int, components: int = COMPONENTS) -> Whitener:
    """Fits to the vectors ``x`` (whole numbers) of a table that lists each once.

    Products are taken after the vectors are centred on the whole part of
    their mean; the remainder is taken off exactly.  Directions in which all
    vectors are equal have no component."""
    spark = fit.sparkSession
    facts = fit.select(F.posexplode("x").alias("i", "x")).groupBy("i").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("x").cast("decimal(38,0)")).alias("s")).orderBy("i").collect()
    n, sums = facts[0]["n"], [int(r["s"]) for r in facts]
    rest, products = _scatter(fit, length, [s // n for s in sums])
    # n ** 2 times the covariance.
    matrix = [[n * products[i][j] - rest[i] * rest[j] for j in range(length)] for i in range(length)]
    trace = sum(matrix[i][i] for i in range(length))
    roots = largest_roots(characteristic_polynomial(spark, matrix), trace, components) if trace else []
    decimals = np.array([[Decimal(x) for x in row] for row in matrix], object)
    axes: list[np.ndarray] = []
    for root in roots:
        axes.append(null_vector(decimals, root, axes))
    with localcontext(prec=DIGITS):
        values = np.array([float(r / n / n) for r in roots])
        explained = np.array([float(r / trace) for r in roots])
    return Whitener(n, sums, values, np.array(axes, float).reshape(len(roots), length), explained)


def identity_error(fit: DataFrame, model: Whitener) -> float:
    """The largest entry of the whitened vectors' covariance minus the identity, measured over the table."""
    k, length = model.components.shape

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((k + 1, k))
        for batch in batches:
            w = model.whiten(batch.column("x").flatten().to_numpy(zero_copy_only=False).reshape(-1, length))
            total += np.concatenate([w.T @ w, w.sum(0)[None]])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], names=["at", "total"])

    total = np.zeros((k + 1, k))
    for r in fit.select("x").mapInArrow(tally, "at long, total double").groupBy("at").agg(F.sum("total").alias("total")).collect():
        total.flat[r["at"]] = r["total"]
    mean = total[k] / model.n
    return float(np.abs(total[:k] / model.n - np.outer(mean, mean) - np.eye(k)).max(initial=0.0))


def whiten_vectors(vectors: DataFrame, scale: int = SCALE, components: int = COMPONENTS) -> tuple[DataFrame, Whitener]:
    """Vectors along the main components of the table, with unit variance.

    Components count as floor(scale * x).  The model is fitted to every
    distinct vector once, so copies do not pull it.  Returns, per usable
    vector, vec_id, ``deviation`` (exact squared distance from the mean, times
    n ** 2) and ``whitened`` (one number per component, by falling variance),
    next to the model; and ``identity_error``, a column with one value.

    Rows left out are those of ``whole.alike``.  Repeated rows and ids keep
    their rows.  A table whose vectors are all equal has no component, so its
    lists are empty; an empty table gives no rows.  Only ``vec_id`` and
    ``embedding`` are read."""
    spark = vectors.sparkSession
    rows, length = alike(vectors)
    rows = spread(rows.select("vec_id", "embedding"))
    kind = rows.schema["vec_id"].dataType.simpleString()

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = whole_numbers(batch.column("embedding"), length, scale, LIMIT)
            ends = pa.array(np.arange(len(x) + 1) * length, pa.int32())
            yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(ends, pa.array(x.ravel()))], names=["x"])

    if not length:
        empty = rows.select("vec_id", F.lit(0).cast("decimal(38,0)").alias("deviation"), F.array().cast("array<double>").alias("whitened"),
                            F.lit(0.0).alias("identity_error"))
        return empty, Whitener(0, [], np.zeros(0), np.zeros((0, 0)), np.zeros(0))
    path = scratch_dir(spark, "distinct-vectors")
    rows.select("embedding").mapInArrow(whole, "x array<long>").distinct().write.parquet(path)
    fit = spark.read.parquet(path)
    model = fit_whitener(fit, length, components)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = whole_numbers(batch.column("embedding"), length, scale, LIMIT)
            far = pa.array([Decimal(d) for d in model.deviation(x)], pa.decimal128(38, 0))
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), far, pa.array(list(model.whiten(x)), pa.list_(pa.float64()))],
                                             names=["vec_id", "deviation", "whitened"])

    found = rows.mapInArrow(project, f"vec_id {kind}, deviation decimal(38,0), whitened array<double>")
    return found.withColumn("identity_error", F.lit(identity_error(fit, model))), model


def whitened_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whitened embeddings, one row per vector and component."""
    found, model = whiten_vectors(spark.read.parquet(table_path(base_dir, "embeddings")))
    explained = F.array(*[F.lit(float(e)) for e in model.explained]).cast("array<double>")
    rows = found.select("vec_id", "deviation", "identity_error", F.posexplode("whitened").alias("i", "whitened"))
    return rows.select("vec_id", (F.col("i") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"),
                       F.col("deviation").cast("long").alias("deviation"), "whitened",
                       F.get(explained, F.col("i")).alias("explained"), "identity_error")
