"""Whitening of embeddings by the exact characteristic polynomial of their scatter matrix.

Vectors become integers, so their scatter matrix is exact. Its characteristic
polynomial is worked out modulo many primes, one task each, and put together by
the Chinese remainder theorem. All its roots are real, so the signs of shifted
coefficients count the roots above any number exactly; bisection isolates each
root, and inverse iteration in long integers gives its component.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import isqrt, log2, prod, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cirrus.session import run_folder

# Binary digits behind the point of roots, and of the numbers that inverse iteration works with.
ROOT_BITS = 64
WORK_BITS = 256

WHITENED_SCHEMA = "vec_id long, component int, n long, deviation long, whitened double, explained double"


def quantize(vectors: DataFrame, scale: int = 64) -> DataFrame:
    """(vec_id, y): every component times ``scale``, rounded down.

    NULL vectors and those with a NULL or non-finite component are left out. A
    vector that is shorter than the longest one has zeros in the dimensions it lacks.
    """
    x = F.col("embedding")
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    whole = vectors.filter(x.isNotNull() & finite)
    width = whole.agg(F.max(F.size(x))).first()[0] or 0
    y = F.transform(x, lambda v: F.floor(v.cast("double") * scale).cast("long"))
    return whole.select("vec_id", F.concat(y, F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size(x))).alias("y"))


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("y").flatten().to_numpy().reshape(batch.num_rows, -1)


def _summed(rows: DataFrame, part: Callable[[np.ndarray], np.ndarray], kind: str) -> dict[int, object]:
    """Sum of ``part`` over all rows, added up in each task first: {place: value}."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                values = part(_matrix(batch)).ravel()
                total = values if total is None else total + values
        if total is not None:
            value = pa.array(total.tolist(), pa.float64() if kind == "double" else pa.decimal128(38, 0))
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int64()), value], names=["at", "value"])

    sums = rows.select("y").mapInArrow(add, f"at long, value {kind}").groupBy("at").agg(F.sum("value").alias("value"))
    return {r["at"]: r["value"] for r in sums.collect()}


def scatter(distinct: DataFrame) -> tuple[int, np.ndarray, np.ndarray]:
    """Number n of rows, their sum T, and n * sum(y y') - T T', the covariance times n squared, in exact integers."""

    def moments(y: np.ndarray) -> np.ndarray:
        y = np.column_stack([np.ones(len(y), np.int64), y])
        if len(y) * float(np.abs(y).max()) ** 2 >= 2.0**62:
            y = y.astype(object)
        return (y.T @ y).astype(object)

    sums = _summed(distinct, moments, "decimal(38,0)")
    side = isqrt(len(sums))
    if side < 2:
        return 0, np.zeros(0, object), np.zeros((0, 0), object)
    m = np.array([int(sums[i]) for i in range(side * side)], object).reshape(side, side)
    n, total = m[0, 0], m[0, 1:]
    return n, total, n * m[1:, 1:] - np.outer(total, total)


def _is_prime(p: int) -> bool:
    """Whether an odd number below 3,215,031,751 is prime (Miller-Rabin with bases that suffice there)."""
    twos = ((p - 1) & -(p - 1)).bit_length() - 1
    for base in (2, 3, 5, 7):
        x = pow(base, (p - 1) >> twos, p)
        if x != 1 and all(pow(x, 1 << k, p) != p - 1 for k in range(twos)):
            return False
    return True


def primes(bits: float) -> list[int]:
    """The largest primes below 2 to the 31 whose product has more than ``bits`` binary digits."""
    found: list[int] = []
    p = 2**31 - 1
    while sum(map(log2, found)) <= bits:
        if _is_prime(p):
            found.append(p)
        p -= 2
    return found


def polynomial_modulo(matrix: np.ndarray, p: int) -> np.ndarray:
    """Coefficients of det(x - matrix) modulo ``p``, constant first, by way of Hessenberg form."""
    h = (matrix % p).astype(np.int64)
    d = len(h)
    for k in range(d - 2):
        below = np.flatnonzero(h[k + 1 :, k]) + k + 1
        if not len(below):
            continue
        if below[0] != k + 1:
            pair, swapped = [k + 1, below[0]], [below[0], k + 1]
            h[pair] = h[swapped]
            h[:, pair] = h[:, swapped]
        factor = h[k + 2 :, k] * pow(int(h[k + 1, k]), -1, p) % p
        h[k + 2 :] = (h[k + 2 :] - factor[:, None] * h[k + 1] % p) % p
        h[:, k + 1] = (h[:, k + 1] + (h[:, k + 2 :] * factor % p).sum(axis=1)) % p
    # The polynomial of every leading block follows from those of the smaller ones.
    blocks = np.zeros((d + 1, d + 1), np.int64)
    blocks[0, 0] = 1
    for k in range(d):
        weight, column = 1, np.zeros(k + 1, np.int64)
        for i in range(k, -1, -1):
            column[i] = int(h[i, k]) * weight % p
            if i:
                weight = weight * int(h[i, i - 1]) % p
        blocks[k + 1, 1:] = blocks[k, :-1]
        blocks[k + 1] = (blocks[k + 1] - (blocks[: k + 1] * column[:, None] % p).sum(axis=0)) % p
    return blocks[d]


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """Exact coefficients of det(x - matrix), constant first, of an integer matrix without negative eigenvalues.

    No coefficient is larger than the product of all (1 + eigenvalue), which
    bounds the number of primes: it follows the size of the matrix alone.
    """
    d = len(matrix)
    moduli = primes(d * log2(1 + int(np.trace(matrix)) / d) + 2)

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.column("id").to_pylist()
            found = [polynomial_modulo(matrix, moduli[i]).tolist() for i in at]
            yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(found, pa.list_(pa.int64()))], names=["id", "rest"])

    tasks = min(len(moduli), 4 * spark.sparkContext.defaultParallelism)
    rests = {r["id"]: r["rest"] for r in spark.range(0, len(moduli), 1, tasks).mapInArrow(reduce, "id long, rest array<long>").collect()}
    product = prod(moduli)
    parts = [product // p * pow(product // p, -1, p) for p in moduli]
    values = [sum(rests[i][k] * part for i, part in enumerate(parts)) % product for k in range(d + 1)]
    return [v - product if 2 * v > product else v for v in values]


def roots_above(polynomial: list[int], x: int) -> int:
    """How many roots of a polynomial with real roots only are larger than ``x``, repeated ones counted each time.

    That is the number of sign changes of the coefficients around ``x``.
    """
    c = list(polynomial)
    for i in range(len(c) - 1):
        for k in range(len(c) - 2, i - 1, -1):
            c[k] += c[k + 1] * x
    signs = [v > 0 for v in c if v]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def largest_root(polynomial: list[int], rank: int, top: int) -> int:
    """The root number ``rank`` from above, which is below ``top``, times 2 to the ROOT_BITS, rounded up."""
    d = len(polynomial) - 1
    fine = [c << ROOT_BITS * (d - k) for k, c in enumerate(polynomial)]
    low, high = -1, top << ROOT_BITS  # above low are ``rank`` roots or more, above high fewer
    over_low, over_high = d, 0
    while high - low > 1 and over_low - over_high > 1:
        middle = (low + high) >> 1
        above = roots_above(fine, middle)
        if above >= rank:
            low, over_low = middle, above
        else:
            high, over_high = middle, above

    def value(x: int) -> int:
        total = 0
        for c in reversed(fine):
            total = total * x + c
        return total

    # One root is left between the two: the sign of the polynomial tells on which side of it a number lies.
    while high - low > 1:
        middle = (low + high) >> 1
        at = value(middle)
        if at == 0 or (at > 0) == (over_high % 2 == 0):
            high = middle
        else:
            low = middle
    return high


def null_vector(matrix: np.ndarray, root: int, seed: int) -> np.ndarray:
    """Unit vector that ``matrix`` minus ``root`` (times 2 to the ROOT_BITS) maps to almost nothing.

    The shift lies just above the root, so equal roots leave equal pivots and
    each ``seed`` leads to another vector of their space.
    """
    d = len(matrix)
    a = matrix * (1 << ROOT_BITS)
    a[np.diag_indices(d)] -= root + 1
    a = a * (1 << WORK_BITS)
    steps = []
    for k in range(d):
        pivot = k + max(range(d - k), key=lambda i: abs(a[k + i, k]))
        a[[k, pivot]] = a[[pivot, k]]
        factor = a[k + 1 :, k] * (1 << WORK_BITS) // a[k, k]
        a[k + 1 :, k:] -= (factor[:, None] * a[k, k:]) >> WORK_BITS
        steps.append((pivot, factor))
    v = np.array(np.random.default_rng(seed).integers(1, 1 << 30, d).tolist(), object) << 2 * WORK_BITS
    for _ in range(3):
        for k, (pivot, factor) in enumerate(steps):
            v[[k, pivot]] = v[[pivot, k]]
            v[k + 1 :] -= (factor * v[k]) >> WORK_BITS
        v = v << 2 * WORK_BITS
        for k in range(d - 1, -1, -1):
            v[k] = (v[k] - (a[k, k + 1 :] * v[k + 1 :]).sum()) // a[k, k]
        v = (v << 3 * WORK_BITS) // max(map(abs, v))
    found = np.array([x / (1 << 3 * WORK_BITS) for x in v])
    return found / np.linalg.norm(found)


def components(spark: SparkSession, matrix: np.ndarray, limit: int) -> tuple[list[int], np.ndarray]:
    """The ``limit`` largest eigenvalues above zero, times 2 to the ROOT_BITS, and one row of unit eigenvector for each."""
    polynomial = characteristic_polynomial(spark, matrix)
    nonzero = len(polynomial) - 1 - next(k for k, c in enumerate(polynomial) if c)
    count = min(limit, nonzero)
    if not count:
        return [], np.zeros((0, len(matrix)))
    top = int(np.trace(matrix)) + 1

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ranks = batch.column("id").to_pylist()
            roots = [largest_root(polynomial, r, top) for r in ranks]
            vectors = [null_vector(matrix, root, r).tolist() for root, r in zip(roots, ranks)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(ranks), pa.array(map(str, roots)), pa.array(vectors, pa.list_(pa.float64()))], names=["id", "root", "vector"]
            )

    found = sorted(spark.range(1, count + 1, 1, count).mapInArrow(solve, "id long, root string, vector array<double>").collect())
    roots, vectors = [int(r["root"]) for r in found], np.array([r["vector"] for r in found])
    for k in range(1, count):  # equal eigenvalues: any directions that are at right angles
        same = [i for i in range(k) if roots[i] - roots[k] <= 1]
        for _ in range(2):
            for i in same:
                vectors[k] -= vectors[k] @ vectors[i] * vectors[i]
        vectors[k] /= np.linalg.norm(vectors[k])
    return roots, vectors


def whiten(vectors: DataFrame, path: str, limit: int = 16) -> DataFrame:
    """Project every vector on the ``limit`` main components of all distinct ones, each scaled to variance 1.

    ``vectors`` has (vec_id, y) with whole numbers y, all of one length. Returns
    ``vec_id``, ``component`` from 1, ``n`` (distinct vectors), ``deviation``
    (sum of the squares of n * y - sum(y), exact; NULL beyond a long),
    ``whitened``, ``explained`` (share of the variance) and ``identity_error``,
    how far the covariance of the result is from the identity. Components without
    variance are left out, so a table without two different vectors has no rows.
    """
    spark = vectors.sparkSession
    vectors.select("y").distinct().write.parquet(f"{path}/distinct")
    distinct = spark.read.schema("y array<long>").parquet(f"{path}/distinct")
    n, total, matrix = scatter(distinct)
    roots, directions = components(spark, matrix, limit) if n > 1 else ([], np.zeros((0, len(total))))
    if not roots:
        return spark.createDataFrame([], f"{WHITENED_SCHEMA}, identity_error double")
    scale = n * n << ROOT_BITS
    spread = np.array([sqrt(r / scale) for r in roots])
    explained = np.array([r / (int(np.trace(matrix)) << ROOT_BITS) for r in roots])
    axes, k = (directions / spread[:, None]).T, len(roots)

    def centred(y: np.ndarray) -> np.ndarray:
        """n * y - sum(y), exact."""
        if n * float(np.abs(y).max(initial=0)) + float(max(map(abs, total))) >= 2.0**62:
            y = y.astype(object)
        return n * y - total.astype(y.dtype)

    def project(y: np.ndarray) -> np.ndarray:
        return (centred(y) / n).astype(np.float64) @ axes

    def gram(y: np.ndarray) -> np.ndarray:
        w = project(y)
        return w.T @ w

    covariance = _summed(distinct, gram, "double")
    error = float(np.abs(np.array([covariance[i] for i in range(k * k)]).reshape(k, k) / n - np.eye(k)).max())

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 4096):
                part = batch.slice(at, 4096)
                y = _matrix(part)
                away = centred(y)
                if (away.astype(np.float64) ** 2).sum(axis=1).max() < 2.0**62:
                    deviation = (away**2).sum(axis=1).tolist()
                else:
                    deviation = [v if v < 1 << 63 else None for v in (away.astype(object) ** 2).sum(axis=1)]
                each = np.repeat(np.arange(len(y)), k)
                columns = [
                    part.column("vec_id").take(pa.array(each)),
                    pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(y))),
                    pa.array(np.full(len(each), n)),
                    pa.array(deviation, pa.int64()).take(pa.array(each)),
                    pa.array(project(y).ravel()),
                    pa.array(np.tile(explained, len(y))),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=["vec_id", "component", "n", "deviation", "whitened", "explained"])

    found = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "y").mapInArrow(rows, WHITENED_SCHEMA)
    return found.withColumn("identity_error", F.lit(error))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sixteen main components of every embedding, whitened over all distinct ones."""
    return whiten(quantize(spark.read.parquet(f"{data_dir}/embeddings.parquet")), run_folder(spark, "whitening"))
