"""Whitens embeddings with components found from an exact characteristic polynomial.

Entries become integers, so the scatter matrix of all distinct vectors is exact.
Its characteristic polynomial is computed modulo enough primes, by reduction to
Hessenberg form, and put together by Chinese remaindering. All its roots are real,
so after moving zero to a place, the changes of sign among the coefficients count
the roots above that place exactly; halving intervals finds each eigenvalue to
many digits. Inverse iteration on the matrix less the eigenvalue, in decimals of
the same precision, gives the component.

The matrix has one row per dimension, so this part does not grow with the table.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal, localcontext

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.llm.corpus import read_corpus

# Integers: floor(STEPS * entry) + SHIFT. The shift cancels in all but the integers themselves.
STEPS, SHIFT = 64, 1_000_000

# Larger entries count as this many steps; doubles tell no single steps apart beyond it.
MOST_STEPS = 2.0**53

# Decimal digits of eigenvalues and components below the trace.
DIGITS = 40


def integer_vectors(df: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> tuple[DataFrame, int]:
    """``(id, x)``, the vectors as integers less the shift, and their length.

    Rows with null, NaN or infinite entries go. Shorter vectors are filled up with zeros.
    """
    entry = F.transform(vector_col, lambda c: c.cast("double"))
    rows = df.select(F.col(id_col).alias("id"), entry.alias("v")).where(F.forall("v", lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False))))
    size = rows.agg(F.max(F.size("v"))).first()[0] or 0
    steps = F.transform("v", lambda c: F.floor(F.greatest(F.least(c * STEPS, F.lit(MOST_STEPS)), F.lit(-MOST_STEPS))).cast("long"))
    return rows.select("id", F.concat(steps, F.array_repeat(F.lit(0).cast("long"), size - F.size("v"))).alias("x")), size


def _products(rows: np.ndarray) -> np.ndarray:
    """Sums of products of all pairs of columns, exact: in floating point while they fit, else in unbounded integers."""
    largest = int(np.abs(rows).max(initial=0))
    if largest**2 * len(rows) < 1 << 53:
        return (rows.T.astype(np.float64) @ rows.astype(np.float64)).astype(np.int64)
    wide = rows.astype(object)
    return wide.T @ wide


@dataclass
class Scatter:
    """Sums over ``n`` distinct integer vectors: per dimension, and of n times their covariance times n."""

    n: int
    sums: list[int]
    matrix: list[list[int]]


def scatter_of(vectors: DataFrame, size: int) -> Scatter:
    """The exact scatter of the distinct vectors in column ``x``.

    Repeated vectors meet after a partial aggregation. Each batch then adds up its
    products, and Spark adds up the batches entry by entry.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = np.triu_indices(size + 1)
        for batch in batches:
            if batch.num_rows:
                rows = np.asarray(batch.column("x").flatten()).reshape(-1, size)
                sums = _products(np.hstack([rows, np.ones((len(rows), 1), np.int64)]))  # the last column counts and adds up
                yield pa.RecordBatch.from_arrays([pa.array(a, pa.int32()), pa.array(b, pa.int32()), pa.array([str(v) for v in sums[a, b]])], names=["a", "b", "total"])

    sums = vectors.select("x").distinct().mapInArrow(run, "a int, b int, total string")
    found = sums.groupBy("a", "b").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect()
    total = {(r.a, r.b): int(r.total) for r in found}
    if not total:
        return Scatter(0, [], [])
    n, each = total[size, size], [total[k, size] for k in range(size)]
    return Scatter(n, each, [[n * total[min(i, j), max(i, j)] - each[i] * each[j] for j in range(size)] for i in range(size)])


def primes_below(limit: int) -> Iterator[int]:
    """Primes in falling order."""
    small = np.ones(int(limit**0.5) + 1, bool)
    small[:2] = False
    for k in range(2, int(len(small) ** 0.5) + 1):
        small[k * k :: k] &= ~small[k]
    factors = np.flatnonzero(small)
    return (k for k in range(limit - 1, 1, -1) if (k % factors[factors * factors <= k]).all())


def polynomial_modulo(matrix: np.ndarray, p: int) -> np.ndarray:
    """The characteristic polynomial of ``matrix`` modulo the prime ``p``, lowest power first.

    ``p`` is below 2**31, so products fit 64 bits.
    """
    h, size = matrix % p, len(matrix)
    for k in range(1, size - 1):  # similar matrix with zeros below the first subdiagonal
        pivots = np.flatnonzero(h[k:, k - 1])
        if not len(pivots):
            continue
        if pivots[0]:
            other = k + pivots[0]
            h[[k, other]] = h[[other, k]]
            h[:, [k, other]] = h[:, [other, k]]
        factor = h[k + 1 :, k - 1] * pow(int(h[k, k - 1]), -1, p) % p
        h[k + 1 :] = (h[k + 1 :] - factor[:, None] * h[k] % p) % p
        h[:, k] = (h[:, k] + (h[:, k + 1 :] * factor % p).sum(axis=1)) % p
    found = np.zeros((size + 1, size + 1), np.int64)  # row m: polynomial of the first m rows and columns
    found[0, 0] = 1
    for m in range(size):
        found[m + 1, 1:] = found[m, :-1]
        factors, below = np.empty(m + 1, np.int64), 1
        for i in range(m, -1, -1):
            factors[i] = h[i, m] * below % p
            below = below * int(h[i, i - 1]) % p if i else 0
        found[m + 1] = (found[m + 1] - (factors[:, None] * found[: m + 1] % p).sum(axis=0)) % p
    return found[size]


def characteristic_polynomial(matrix: list[list[int]]) -> list[int]:
    """The exact coefficients, lowest power first, of a matrix that has no negative eigenvalue.

    A coefficient is a sum of products of eigenvalues, so (1 + trace) to the power of
    the size bounds them all, and enough primes are used to tell such numbers apart.
    """
    size, trace = len(matrix), sum(matrix[k][k] for k in range(len(matrix)))
    bound, modulus, found = 2 * (1 + trace) ** size + 1, 1, [0] * (size + 1)
    wide = np.array(matrix, dtype=object)
    for p in primes_below(1 << 31):
        if modulus > bound:
            break
        part = polynomial_modulo((wide % p).astype(np.int64), p).tolist()
        inverse = pow(modulus, -1, p)
        found = [f + modulus * ((c - f) * inverse % p) for f, c in zip(found, part)]
        modulus *= p
    return [f - modulus if 2 * f > modulus else f for f in found]


def roots_above(polynomial: list[int], place: int) -> int:
    """How many roots are greater than ``place``, counted as often as they occur; all roots must be real."""
    shifted = polynomial[::-1]
    for stop in range(len(shifted), 1, -1):
        carry = 0
        for k in range(stop):
            shifted[k] = carry = carry * place + shifted[k]
    signs = [c > 0 for c in shifted if c]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def largest_roots(polynomial: list[int], count: int, trace: int) -> list[Decimal]:
    """The ``count`` largest roots above zero, or all of them if fewer, in falling order.

    Roots are looked for as integers after multiplying them by a power of two that
    gives ``DIGITS`` digits below the trace. Once a root is alone in its interval, the
    polynomial's sign tells on which side of a place it lies.
    """
    size = len(polynomial) - 1
    bits = max(0, int(DIGITS * 3.33) - trace.bit_length())
    scaled = [c << bits * (size - k) for k, c in enumerate(polynomial)]
    top, known = (trace << bits) + 1, {}

    def above(place: int) -> int:
        if place not in known:
            known[place] = roots_above(scaled, place)
        return known[place]

    def positive(place: int) -> bool:
        value = 0
        for c in reversed(scaled):
            value = value * place + c
        return value > 0

    found = []
    for k in range(min(count, above(0))):
        low, high = 0, top  # more than k roots lie above low, at most k above high
        while high - low > max(1, low >> int(DIGITS * 3.33)):
            middle = (low + high) // 2
            alone = known.get(low) == k + 1 and known.get(high) == k
            more = positive(middle) == bool(k % 2) if alone else above(middle) > k
            if alone:  # a root at the middle itself stays at the edge of what is left
                known[middle] = k + more
            low, high = (middle, high) if more else (low, middle)
        found.append(Decimal(low + high) / 2 / (1 << bits))
    return found


def component_of(matrix: np.ndarray, value: Decimal, others: list[np.ndarray], trace: Decimal) -> np.ndarray:
    """A unit vector that ``matrix`` stretches by ``value``, at right angles to ``others``.

    Each step solves the matrix less the value, factored once; what remains of other
    components shrinks by their distance from the value.
    """
    size, tiny = len(matrix), trace.scaleb(-2 * DIGITS)
    rest, order = matrix - value * np.array([[Decimal(int(i == j)) for j in range(size)] for i in range(size)]), list(range(size))
    for k in range(size):
        pivot = max(range(k, size), key=lambda i: abs(rest[i, k]))
        rest[[k, pivot]], order[k], order[pivot] = rest[[pivot, k]], order[pivot], order[k]
        if abs(rest[k, k]) < tiny:
            rest[k, k] = tiny
        rest[k + 1 :, k] /= rest[k, k]
        rest[k + 1 :, k + 1 :] -= np.outer(rest[k + 1 :, k], rest[k, k + 1 :])
    at = np.array([Decimal(v) for v in np.random.default_rng(len(others)).normal(size=size).tolist()])
    for _ in range(4):
        at = at[order]
        for k in range(size):
            at[k + 1 :] -= at[k] * rest[k + 1 :, k]
        for k in range(size - 1, -1, -1):
            at[k] /= rest[k, k]
            at[:k] -= at[k] * rest[:k, k]
        at = at / max(abs(a) for a in at)
        for other in others:
            at = at - (at @ other) * other
        at = at / (at @ at).sqrt()
    return at


@dataclass
class Whitening:
    """What whitening needs: the scatter's count and sums, and per component its direction, scale and share."""

    n: int
    sums: list[int]
    weights: np.ndarray
    explained: np.ndarray
    identity_error: float


def fit(scatter: Scatter, components: int = 16) -> Whitening:
    """Up to ``components`` directions with any variance, from the largest.

    ``identity_error`` is how far the whitened vectors' covariance, with the
    rounded weights that are used, is from the identity at most.
    """
    n, size = scatter.n, len(scatter.sums)
    trace = sum(scatter.matrix[k][k] for k in range(size))
    if not trace:
        return Whitening(n, scatter.sums, np.zeros((size, 0)), np.zeros(0), 0.0)
    with localcontext() as context:
        context.prec = 2 * DIGITS + len(str(trace))
        values = largest_roots(characteristic_polynomial(scatter.matrix), components, trace)
        matrix = np.array([[Decimal(v) for v in row] for row in scatter.matrix])
        vectors: list[np.ndarray] = []
        for value in values:
            vectors.append(component_of(matrix, value, vectors, Decimal(trace)))
        weights = np.array([[float(v * n / value.sqrt()) for v in vector] for vector, value in zip(vectors, values)]).T
        exact = np.array([[Decimal(float(w)) for w in row] for row in weights])
        covariance = exact.T @ matrix @ exact / n**2
        error = max(abs(c - int(i == j)) for i, row in enumerate(covariance) for j, c in enumerate(row))
        return Whitening(n, scatter.sums, weights, np.array([float(v / trace) for v in values]), float(error))


def whiten(df: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", components: int = 16) -> DataFrame:
    """Every vector's whitened coordinates: ``id, component, n, deviation, whitened, explained, identity_error``.

    ``n`` is the number of distinct integer vectors, over which means and covariance
    are taken, so repeated rows do not weigh more, though each has its own result.
    ``deviation`` is the exact sum of squares of n times the vector less the sums, null
    beyond 64 bits. Rows whose vector is null or has null, NaN or infinite entries are
    left out. Vectors shorter than the longest count as filled up with zeros.
    Components without any variance are left out, so a table of equal vectors, like
    an empty one, gives no rows. Other columns are ignored.
    """
    vectors, size = integer_vectors(df, id_col, vector_col)
    kind = vectors.schema["id"].dataType.simpleString()
    found = fit(scatter_of(vectors, size), components)
    n, sums, count = found.n, np.array(found.sums, dtype=object), len(found.explained)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows if count else 0, 2000):
                batch = whole.slice(start, 2000)
                rows = np.asarray(batch.column("x").flatten()).reshape(-1, size)
                reach = n * int(np.abs(rows).max(initial=0)) + max(map(abs, found.sums))
                away = rows * n - sums.astype(np.int64) if reach**2 * size < 1 << 63 else rows.astype(object) * n - sums
                squares = [int(s) if s < 1 << 63 else None for s in (away * away).sum(axis=1)]
                whitened = (away.astype(np.float64) / n) @ found.weights
                each = np.repeat(np.arange(len(rows)), count)
                columns = [
                    batch.column("id").take(pa.array(each)),
                    pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(rows))),
                    pa.array(np.full(len(each), n)),
                    pa.array(squares, pa.int64()).take(pa.array(each)),
                    pa.array(whitened.ravel()),
                    pa.array(np.tile(found.explained, len(rows))),
                    pa.array(np.full(len(each), found.identity_error)),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=["id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return vectors.mapInArrow(run, f"id {kind}, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double")


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The table of embeddings on its first 16 components, whitened."""
    return whiten(read_corpus(spark, folder, "embeddings")).withColumnRenamed("id", "vec_id")
