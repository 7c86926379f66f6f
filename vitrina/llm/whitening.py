"""Whitening of embeddings by their covariance, one distinct vector at a time.

Vectors are put on a lattice of whole numbers, where equal ones are grouped and
counted. Sums over the lattice are exact. The covariance is a matrix product of
the centred distinct vectors, each weighted by its count (or by one); its
eigenvectors turn every distinct vector once into components of unit variance,
and the rows get them back by a join. What passes through the driver is one
number per pair of dimensions.

Vectors that are null or empty or hold a null or non-finite entry have no row in
the result. Repeated rows stay repeated. Components without variance are null.
Vectors of different lengths are an error. An empty table gives an empty one."""

from __future__ import annotations

from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrina.llm.common import read_table, stored

#: Lattice points per unit, and the point of zero.
SCALE, ZERO = 1024, 100_000
#: Lattice points at most this far from zero; entries beyond it are held at it.
REACH = 1 << 31
#: A vector with one row in so many is joined by broadcast; there are at most so many of them.
HOT_SHARE = 1000


def lattice(vector: Column) -> Column:
    """The lattice point of a vector."""
    steps = lambda c: F.least(F.greatest(c.cast("double") * SCALE, F.lit(-float(REACH))), F.lit(float(REACH)))
    return F.transform(vector, lambda c: F.floor(steps(c)) + ZERO)


def usable(vector: Column) -> Column:
    """Whether a vector has entries and all of them are finite numbers."""
    finite = lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf"))
    return F.coalesce((F.size(vector) > 0) & F.forall(vector, finite), F.lit(False))


def _matrix(column: pa.Array, dtype) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1).astype(dtype, copy=False)


def _scatter(points: DataFrame, column: str, weight: str, centre: np.ndarray, rest: np.ndarray) -> np.ndarray:
    """Weighted sum of the outer products of the centred vectors.

    ``centre`` is taken off first, without rounding, and then ``rest``."""
    d = len(centre)
    rows, columns = np.triu_indices(d)

    def run(batches):
        total = np.zeros((d, d))
        for batch in batches:
            x = _matrix(batch.column(0), centre.dtype) - centre - rest
            total += (x * batch.column(1).to_numpy()[:, None]).T @ x
        yield pa.RecordBatch.from_arrays([pa.array(rows), pa.array(columns), pa.array(total[rows, columns])], ["i", "j", "value"])

    parts = points.select(column, weight).mapInArrow(run, "i long, j long, value double")
    out = np.zeros((d, d))
    for i, j, value in parts.groupBy("i", "j").agg(F.sum("value")).collect():
        out[i, j] = out[j, i] = value
    return out


def whiten(vectors: DataFrame, vector_col: str = "embedding", components: int = 8, by_count: bool = True) -> DataFrame:
    """All columns but the vector, and per row: ``fit_size`` (sum of the fit's
    weights), ``deviation`` (squared distance from the mean on the lattice, times
    the square of fit_size), ``whitened`` (the components, largest variance
    first), ``explained`` (their shares of the variance) and ``identity_error``
    (how far the covariance of ``whitened`` is from the identity).

    ``by_count`` weighs each distinct vector by its number of rows, else by one."""
    taken = {"fit_size", "deviation", "whitened", "explained", "identity_error"}
    kept = [c for c in vectors.columns if c != vector_col and c.lower() not in taken]
    named = vectors.where(usable(F.col(vector_col))).select(
        F.struct(*kept).alias("row"), lattice(F.col(vector_col)).alias("x"))
    # Two independent hashes stand for a lattice point in the join.
    keyed = named.withColumns({"k1": F.xxhash64("x"), "k2": F.xxhash64(F.lit(1), "x")})
    points = stored(keyed.groupBy("k1", "k2", "x").agg(F.count(F.lit(1)).alias("n_rows"))
                    .withColumn("weight", F.col("n_rows") if by_count else F.lit(1).cast("long")), "points")
    n_rows, n, shortest, longest = points.agg(F.sum("n_rows"), F.sum("weight"), F.min(F.size("x")), F.max(F.size("x"))).first()
    if shortest != longest:
        raise ValueError(f"vectors of {shortest} to {longest} entries cannot share a covariance")
    done = stored(_whitened(points, n or 0, longest or 0, components), "whitened")
    hot = F.col("n_rows") * HOT_SHARE >= (n_rows or 0)
    common, rest = done.where(hot).drop("n_rows"), done.where(~hot).drop("n_rows")
    rows, key = stored(keyed.drop("x"), "rows"), ["k1", "k2"]
    joined = rows.join(F.broadcast(common), key).unionByName(
        rows.join(F.broadcast(common.select(*key)), key, "left_anti").join(rest, key))
    return joined.select("row.*", *sorted(taken))


def _whitened(points: DataFrame, n: int, d: int, components: int) -> DataFrame:
    """Components of every distinct vector."""
    sums = np.zeros(d, np.int64)
    for i, total in points.select("weight", F.posexplode("x")).groupBy("pos").agg(F.sum(F.col("col") * F.col("weight"))).collect():
        sums[i] = total
    centre = sums // max(n, 1)
    rest = (sums - centre * n) / max(n, 1)
    spread = _scatter(points, "x", "weight", centre, rest) / max(n, 1)
    values, axes = np.linalg.eigh(spread)
    values, axes = values[::-1][:components], axes[:, ::-1][:, :components]
    axes = axes * np.where(axes[np.abs(axes).argmax(0), np.arange(axes.shape[1])] < 0, -1, 1) if d else axes
    there = values > spread.trace() * d * 1e-14
    turn = axes[:, there] / np.sqrt(values[there])
    lost = len(values) - turn.shape[1]
    explained = values / spread.trace() if there.any() else np.zeros(len(values))

    def run(batches):
        for batch in batches:
            x = _matrix(batch.column(0), np.int64)
            out = (x - centre - rest) @ turn
            away = n * x - sums
            if float(np.abs(away).max(initial=0)) ** 2 * d >= 2.0 ** 62:
                away = away.astype(object)
            deviation = pa.array([Decimal(int(s)) for s in (away * away).sum(1)], pa.decimal128(38))
            white = pa.array([row + [None] * lost for row in out.tolist()], pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], deviation, white],
                                             ["k1", "k2", "n_rows", "weight", "deviation", "whitened"])

    schema = "k1 long, k2 long, n_rows long, weight long, deviation decimal(38,0), whitened array<double>"
    done = stored(points.select("x", "k1", "k2", "n_rows", "weight").mapInArrow(run, schema), "components")
    k = turn.shape[1]
    known = done.select(F.slice("whitened", 1, k).alias("known"), "weight")
    error = np.abs(_scatter(known, "known", "weight", np.zeros(k), np.zeros(k)) / max(n, 1) - np.eye(k)).max(initial=0)
    return done.select("k1", "k2", "n_rows", F.lit(n).cast("long").alias("fit_size"), "deviation", "whitened",
                       F.lit(explained.tolist()).cast("array<double>").alias("explained"), F.lit(float(error)).alias("identity_error"))


def whitening_report(spark: SparkSession, folder: str) -> DataFrame:
    """The eight largest components of every embedding, one row each."""
    white = whiten(read_table(spark, folder, "embeddings").select("vec_id", "embedding"))
    each = white.select("*", F.posexplode("whitened").alias("at", "value"))
    return each.select("vec_id", (F.col("at") + 1).alias("component"), F.col("fit_size").alias("n"),
                       F.col("deviation").try_cast("long").alias("deviation"), F.col("value").alias("whitened"),
                       F.get("explained", F.col("at")).alias("explained"), "identity_error")
