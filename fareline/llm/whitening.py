"""Whiten integer vectors along their strongest principal components, from exact arithmetic.

The scatter matrix of the vectors is summed exactly.  Its characteristic polynomial is
computed modulo many primes, each by reduction to Hessenberg form, and put together by Chinese
remaindering.  All roots are real, so the sign changes of the polynomial shifted to a value count
the roots above it exactly; bisection narrows each root down, however close or equal they
are.  Solving with the scatter less a root then gives its component (inverse iteration), in
decimal arithmetic with digits to spare.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from decimal import Decimal, localcontext

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DecimalType, DoubleType, LongType

from fareline.llm.tables import keep, map_arrow

ROOT_BITS = 120
DIGITS = 90


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Rows of integers; shorter ones end in zeros."""
    sizes = np.diff(column.offsets.to_numpy())
    matrix = np.zeros((len(column), width), np.int64)
    matrix[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy()
    return matrix


def _sums(width: int, centre: np.ndarray):
    """Exact sums of the centred vectors and of their products, one row per matrix cell."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width + 1, width + 1), object)
        for batch in batches:
            x = np.column_stack([np.ones(len(batch), np.int64), _matrix(batch["terms"], width) - centre])
            largest = int(np.abs(x).max(initial=0))
            # Products of doubles are exact below 2**53; larger ones are summed as Python integers.
            exact = x.astype(float) if largest ** 2 * len(x) < 2 ** 53 else x.astype(object)
            product = exact.T @ exact
            total += product.astype(np.int64).astype(object) if product.dtype == float else product
        rows, columns = np.triu_indices(width + 1)
        yield pa.RecordBatch.from_pydict({"row": pa.array(rows, pa.int32()), "column": pa.array(columns, pa.int32()),
                                          "total": pa.array([Decimal(int(v)) for v in total[rows, columns]], pa.decimal128(38, 0))})

    return run


def scatter_matrix(vectors: DataFrame, width: int, centre: list[int]) -> tuple[int, list[int], list[list[int]]]:
    """(n, S, M): row count, sums of the vectors, and n * (sum of products) less the products of the sums.

    M is n**2 times the covariance.  ``centre`` only keeps the sums small; it does not change M.
    """
    cells = vectors.transform(map_arrow, _sums(width, np.array(centre, np.int64)), "row int, column int, total decimal(38,0)")
    held = {(r["row"], r["column"]): int(r["total"]) for r in cells.groupBy("row", "column").agg(F.sum("total").alias("total")).collect()}
    n, own = held[0, 0], [held[0, i + 1] for i in range(width)]
    matrix = [[n * held[min(i, j) + 1, max(i, j) + 1] - own[i] * own[j] for j in range(width)] for i in range(width)]
    return n, [s + n * c for s, c in zip(own, centre, strict=True)], matrix


def _is_prime(n: int) -> bool:
    """Miller-Rabin; certain for odd n from 9 to 3,215,031,750 with these bases."""
    twos = ((n - 1) & (1 - n)).bit_length() - 1
    odd = (n - 1) >> twos
    return all(pow(a, odd, n) == 1 or any(pow(a, odd << k, n) == n - 1 for k in range(twos)) for a in (2, 3, 5, 7))


def polynomial_modulo(matrix: np.ndarray, p: int) -> np.ndarray:
    """Coefficients of det(x - matrix) modulo a prime below 2**31, the constant first."""
    h, size = matrix % p, len(matrix)
    for j in range(size - 2):
        below = np.flatnonzero(h[j + 1:, j])
        if not len(below):
            continue
        pivot = j + 1 + below[0]
        h[[j + 1, pivot]] = h[[pivot, j + 1]]
        h[:, [j + 1, pivot]] = h[:, [pivot, j + 1]]
        factor = h[j + 2:, j] * pow(int(h[j + 1, j]), -1, p) % p
        h[j + 2:] = (h[j + 2:] - factor[:, None] * h[j + 1] % p) % p
        h[:, j + 1] = (h[:, j + 1] + (h[:, j + 2:] * factor % p).sum(axis=1)) % p
    found = np.zeros((size + 1, size + 1), np.int64)
    found[0, 0] = 1
    for k in range(size):
        found[k + 1, 1:] = found[k, :-1]
        found[k + 1] = (found[k + 1] - h[k, k] * found[k] % p) % p
        below = 1
        for i in range(k - 1, -1, -1):
            below = below * int(h[i + 1, i]) % p
            if not below:
                break
            found[k + 1] = (found[k + 1] - int(h[i, k]) * below % p * found[i] % p) % p
    return found[size]


def characteristic_polynomial(spark, matrix: list[list[int]]) -> list[int]:
    """Integer coefficients of det(x - matrix), the constant first, for a matrix without negative roots.

    The primes are dealt to the executors.  What comes back is a row per prime, so its size
    depends on the matrix alone.
    """
    size = len(matrix)
    # With non-negative roots no coefficient is larger than (1 + mean root) ** size.
    bits = size * (2 + sum(matrix[i][i] for i in range(size)) // size).bit_length() + 2
    primes, candidate = [], 2 ** 31 - 1
    while len(primes) * 30 < bits:
        if _is_prime(candidate):
            primes.append(candidate)
        candidate -= 2

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [polynomial_modulo(np.array([[v % p for v in row] for row in matrix], np.int64), p) for p in batch["prime"].tolist()]
            yield pd.DataFrame({"prime": batch["prime"], "rest": rows})

    dealt = spark.createDataFrame([(p,) for p in primes], "prime long").repartition(min(len(primes), 32), "prime")
    rest = {r["prime"]: r["rest"] for r in dealt.mapInPandas(run, "prime long, rest array<long>").collect()}
    product = math.prod(primes)
    weight = {p: product // p * pow(product // p, -1, p) for p in primes}
    values = [sum(rest[p][k] * weight[p] for p in primes) % product for k in range(size + 1)]
    return [v - product if 2 * v > product else v for v in values]


def largest_roots(polynomial: list[int], count: int) -> list[Decimal]:
    """The largest positive roots, repeated ones repeated, of a polynomial whose roots are all real and not negative."""
    size = len(polynomial) - 1
    zeros = next(k for k, c in enumerate(polynomial) if c)
    bound = max(-polynomial[size - 1], 1).bit_length() if size else 0
    # Roots are sought in units of 2**-shift, so that even small ones have enough bits.
    shift = ROOT_BITS
    scaled = [c << shift * (size - k) for k, c in enumerate(polynomial)][zeros:]

    def above(value: int) -> int:
        """Roots greater than a value: the sign changes of the polynomial moved there."""
        moved = scaled[:]
        for i in range(len(moved) - 1):
            for k in range(len(moved) - 2, i - 1, -1):
                moved[k] += value * moved[k + 1]
        signs = [c > 0 for c in moved if c]
        return sum(a != b for a, b in zip(signs, signs[1:]))

    def negative(value: int) -> bool:
        total = 0
        for c in reversed(scaled):
            total = total * value + c
        return total < 0

    roots = []
    for rank in range(1, min(count, size - zeros) + 1):
        low, high = 0, 1 << bound + shift
        over, under = 0, size - zeros
        while high - low > 1 + (low >> ROOT_BITS):
            middle = (low + high) // 2
            if under - over == 1:
                # One root is left: the sign changes there and nowhere else.
                more = negative(middle) == (rank % 2 == 1)
            else:
                found = above(middle)
                more = found >= rank
                over, under = (over, found) if more else (found, under)
            low, high = (middle, high) if more else (low, middle)
        roots.append(high)
    with localcontext() as context:
        context.prec = DIGITS
        return [Decimal(r) / (1 << shift) for r in roots]


def _solve(matrix: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Gaussian elimination with row exchange; a vanished pivot becomes tiny, as inverse iteration wants it."""
    a = np.column_stack([matrix, right])
    size = len(a)
    tiny = max(abs(v) for v in matrix.flat) * Decimal(10) ** (8 - DIGITS) or Decimal(1)
    for k in range(size):
        pivot = k + max(range(size - k), key=lambda i: abs(a[k + i, k]))
        a[[k, pivot]] = a[[pivot, k]]
        if abs(a[k, k]) < tiny:
            a[k, k] = tiny
        if k + 1 < size:
            a[k + 1:, k:] -= np.outer(a[k + 1:, k] / a[k, k], a[k, k:])
    solution = np.zeros(size, object)
    for k in range(size - 1, -1, -1):
        solution[k] = (a[k, size] - np.dot(a[k, k + 1:size], solution[k + 1:])) / a[k, k]
    return solution


def root_vectors(matrix: list[list[int]], roots: list[Decimal]) -> np.ndarray:
    """A unit vector for each root, one per row; those of equal roots are orthogonal too."""
    with localcontext() as context:
        context.prec = DIGITS
        exact = np.array([[Decimal(v) for v in row] for row in matrix], object)
        found: list[np.ndarray] = []
        start = np.random.Generator(np.random.PCG64(11)).integers(1, 1000, (len(roots), len(matrix)))
        for root, first in zip(roots, start, strict=True):
            vector = np.array([Decimal(int(v)) for v in first], object)
            shifted = exact.copy()
            shifted[np.diag_indices(len(matrix))] -= root
            for _ in range(3):
                for other in found:
                    vector = vector - np.dot(vector, other) * other
                vector = _solve(shifted, vector)
                vector = vector / np.dot(vector, vector).sqrt()
            for other in found:
                vector = vector - np.dot(vector, other) * other
            found.append(vector / np.dot(vector, vector).sqrt())
        return np.array(found).astype(float).reshape(len(found), len(matrix))


def _project(n: int, sums: np.ndarray, projection: np.ndarray, schema_names: list[str]):
    """Deviation and whitened values of every vector."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch["terms"], len(sums))
            deviation, values = [], np.zeros((len(x), len(projection)))
            if len(sums) and len(x):
                fits = (int(np.abs(x).max()) * n + int(max(abs(s) for s in sums))) ** 2 * len(sums) < 2 ** 63
                apart = n * x - sums.astype(np.int64) if fits else n * x.astype(object) - sums
                if not fits:
                    close = max(abs(int(v)) for v in apart.flat) ** 2 * len(sums) < 2 ** 63
                    apart = apart.astype(np.int64) if close else apart
                deviation = (apart * apart).sum(axis=1).tolist()
                values = apart.astype(float) @ projection.T
            columns = {name: batch[name] for name in schema_names}
            columns |= {"deviation": pa.array([Decimal(v) for v in deviation] or [Decimal(0)] * len(x), pa.decimal128(38, 0)),
                        "whitened": pa.ListArray.from_arrays(np.arange(len(x) + 1, dtype=np.int32) * len(projection), values.reshape(-1))}
            yield pa.RecordBatch.from_pydict(columns)

    return run


def _moments(count: int):
    """Sums of the whitened values and of their products, one row per task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((count + 1, count + 1))
        for batch in batches:
            values = batch["whitened"].flatten().to_numpy().reshape(len(batch), count)
            values = np.column_stack([np.ones(len(batch)), values])
            total += values.T @ values
        cell = np.arange(total.size, dtype=np.int32)
        yield pa.RecordBatch.from_pydict({"cell": pa.array(cell), "total": pa.array(total.reshape(-1))})

    return run


def whiten(vectors: DataFrame, components: int = 8) -> DataFrame:
    """Every vector projected on the strongest principal components, each scaled to variance 1.

    ``vectors`` holds terms (array of long).  Returns its other columns with n (vectors used),
    deviation (squared distance from the mean, times n**2, exact), whitened (one double per component, the
    strongest first), explained (each component's share of the total variance) and identity_error
    (how far the covariance of the whitened values is from the identity, at its worst
    entry).  These replace input columns of those names.

    Rows whose terms are null or hold a null take no part.  Shorter vectors end in zeros.
    Components without variance are left out, so equal vectors, or a single one, have none and
    identity_error is 0.  Rows without an id and repeated rows count each.  An empty table gives an empty one.
    """
    names = [c for c in vectors.columns if c not in ("terms", "n", "deviation", "whitened", "explained", "identity_error")]
    vectors = vectors.select(*names, "terms").filter(F.coalesce(F.forall("terms", lambda x: x.isNotNull()), F.lit(False)))
    spark = vectors.sparkSession
    width, any_terms = vectors.agg(F.max(F.size("terms")), F.any_value("terms")).first()
    width = width or 0
    n, sums, roots, axes, trace = 0, [], [], np.zeros((0, width)), 1
    if width:
        n, sums, scatter = scatter_matrix(vectors, width, any_terms + [0] * (width - len(any_terms)))
        trace = sum(scatter[i][i] for i in range(width))
        if trace:
            roots = largest_roots(characteristic_polynomial(spark, scatter), components)
            axes = root_vectors(scatter, roots)
    # The scatter is n**2 times the covariance and a deviation n times the distance, so n cancels out.
    projection = axes / np.sqrt(np.array([float(r) for r in roots])).reshape(-1, 1)
    schema = vectors.drop("terms").schema.add("deviation", DecimalType(38, 0)).add("whitened", ArrayType(DoubleType()))
    projected = keep(vectors.transform(map_arrow, _project(n, np.array(sums, object), projection, names), schema))

    error = 0.0
    if roots:
        cells = projected.select("whitened").transform(map_arrow, _moments(len(roots)), "cell int, total double")
        total = np.array([r[1] for r in cells.groupBy("cell").agg(F.sum("total")).orderBy("cell").collect()]).reshape(len(roots) + 1, -1)
        mean = total[0, 1:] / total[0, 0]
        error = float(np.abs(total[1:, 1:] / total[0, 0] - np.outer(mean, mean) - np.eye(len(roots))).max())
    explained = F.array(*[F.lit(float(r / trace)) for r in roots]).cast("array<double>")
    return projected.select(*names, F.lit(n).cast(LongType()).alias("n"), "deviation", "whitened",
                            explained.alias("explained"), F.lit(error).alias("identity_error"))
